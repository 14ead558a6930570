"""Fixed values the jobs share: size classes, allowed domains, report labels."""

from __future__ import annotations

from dataclasses import dataclass

# Size classes: upper bound of each right-closed population bin, with its label,
# smallest first.  Rows above the last bound fall in the final label.
SIZE_BIN_UPPER_BOUNDS = (10_000_000, 50_000_000, 100_000_000, 500_000_000)
SIZE_LABELS = ("Pequeño", "Mediano", "Grande", "Muy Grande", "Mega Poblado")

# Domains whose pages the scraper may read.
ALLOWED_DOMAINS = ("atlaswiki.example", "en.atlaswiki.example")

# Rows skipped at the top of every page table (the header and the world total).
SKIPPED_TABLE_ROWS = 2
DEFAULT_MAX_RECORDS = 50
# A row becomes a record only with at least this many data cells.
MIN_RECORD_CELLS = 6
RECORD_FIELDS = ("country", "population", "percentage", "date", "source")

# Statistics of the summary report, in display order.
SUMMARY_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")

# Display names of the report's top table, in column order: rank, name,
# millions, share of world, size class.  The dashboard's detail table shows the
# middle three.
DISPLAY_NAMES = ("Ranking", "País", "Población (M)", "% Mundial", "Categoría")
DISPLAY_SOURCES = ("rank", "country_clean", "population_millions", "percentage_numeric", "population_category")
DEFAULT_HEAD_ROWS = 10

# Dashboard defaults.
DEFAULT_TOP_N = 20
DETAIL_ROWS = 15
ALL_CONTINENTS = "all"
OTHER_CONTINENT = "Other"
TOP_K_SHARE = 10

# Columns the dashboard needs in any input table.
VIEW_REQUIRED_COLUMNS = ("country_clean", "population_numeric", "percentage_numeric")

EXPORT_FORMATS = ("csv", "excel", "json", "parquet")
DEFAULT_EXPORT_FORMATS = ("csv", "excel")


@dataclass(frozen=True)
class SizeBins:
    """Right-closed population bins and their labels, smallest first."""

    upper_bounds: tuple[int, ...] = SIZE_BIN_UPPER_BOUNDS
    labels: tuple[str, ...] = SIZE_LABELS

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.upper_bounds) + 1:
            raise ValueError("need one more label than upper bounds")
        if list(self.upper_bounds) != sorted(set(self.upper_bounds)):
            raise ValueError("upper bounds must be strictly increasing")


DEFAULT_BINS = SizeBins()
