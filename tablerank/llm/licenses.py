"""Find licence statements in texts and decide what they allow.

One Aho-Corasick automaton finds notice phrases and licence tags in the
text's words.  The expression after a tag, such as ``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``, is brought into postfix order by the shunting-yard
algorithm and evaluated against a set of accepted licences.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Set

import pyarrow as pa
from pyspark.sql import DataFrame

from tablerank.llm import texts
from tablerank.sources.worker import ship_by_value

ship_by_value(sys.modules[__name__])
ship_by_value(texts)

#: Phrases that mark a licence or reservation in any text, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that name one licence.
NOTICE_PHRASES = {
    "apache license version 2 0": "apache-2.0",
    "mit license": "mit",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "mozilla public license": "mpl-2.0",
    "cc0 1 0": "cc0-1.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"

#: Licences whose texts may be used.
ACCEPTED = frozenset(
    "apache-2.0 mit bsd-2-clause bsd-3-clause cc0-1.0 cc-by cc-by-4.0 cc-by-sa cc-by-sa-4.0 mpl-2.0 public-domain isc unlicense".split()
)

#: How licence identifiers begin; versions and variants follow after hyphens, as in BSD-3-Clause.
LICENSE_STEMS = (
    "0bsd aal afl agpl apache apsl artistic beerware blueoak bsd bsl cal cc cc0 cddl cdla cecill cern cpal cpl ecl efl "
    "epl eudatagrid eupl fsfap ftl gfdl gpl hpnd icu ijg imagemagick ipa ipl isc json lal lgpl libpng libtiff lpl lppl "
    "miros mit motosoto mpl ms mulanpsl nasa naumen ncsa nposl ntp odbl odc ofl oldap openssl osl pddl php postgresql "
    "psf python qpl rpl rpsl ruby sgi simpl sissl sleepycat spl sspl tcl ucl unicode unlicense upl vim vsl w3c watcom "
    "wtfpl x11 xnet zend zlib zpl"
).split()
_LICENSE = re.compile(rf"(?:{'|'.join(LICENSE_STEMS)})(?:-[a-z0-9.]+)*\+?|(?:documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+")
_EXCEPTION = re.compile(r"[a-z0-9.-]+-(?:exception|note)(?:-[a-z0-9.]+)*|gpl-cc-1\.0|additionref-[a-z0-9.-]+")

# Words hold ASCII letters and digits and every byte of a non-ASCII character.
_FOLD = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)
_TAGGED = re.compile(r"(?i:spdx[^0-9a-z\n]+license[^0-9a-z\n]+identifier)[^0-9A-Za-z(\n]*([^\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def postfix(expression: str) -> list[str]:
    """The longest leading licence expression in postfix order; empty if there is none.

    Operands are licence identifiers, and after ``with`` those of exceptions;
    any other word ends the expression.
    """
    output: list[str] = []
    operators: list[str] = []
    best: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        low = token.lower()
        if token == "(" and operand_next:
            operators.append(token)
        elif token == ")" and not operand_next and "(" in operators:
            while operators[-1] != "(":
                output.append(operators.pop())
            operators.pop()
        elif low in _PRECEDENCE and not operand_next:
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[low]:
                output.append(operators.pop())
            operators.append(low)
            operand_next = True
        elif operand_next and (_EXCEPTION if operators[-1:] == ["with"] else _LICENSE).fullmatch(low):
            output.append(low)
            operand_next = False
        else:
            break
        if not operand_next and "(" not in operators:
            best = output + operators[::-1]
    return best


def evaluate(expression: list[str], accepted: Set[str]) -> bool:
    """Whether a postfix expression can be met with accepted licences only.

    An exception added by ``with`` only grants more, so the licence decides.
    """
    stack: list[bool] = []
    for token in expression:
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left and right if token == "and" else left or right)
        else:
            stack.append(token in accepted)
    return stack[0]


def operands(expression: list[str]) -> list[str]:
    return [t for t in expression if t not in _PRECEDENCE]


SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, accepted boolean"
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_PHRASES, accepted: Set[str] = ACCEPTED
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its licence statements.

    ``n_base`` counts the places of :data:`BASE_PHRASES`, ``first_word`` and
    ``last_word`` are the first and last word at which one starts (from 0).
    ``labels`` adds the licences named by ``notices`` and by tagged
    expressions.  ``score`` is the strength of the evidence that the text is
    under a stated licence: 1 for a tagged expression, 0.8 for a notice that
    names a licence, 0.5 for a base phrase alone, else 0.  ``accepted`` is
    null without evidence; a tagged expression decides over notices, and of
    several, all must be accepted.

    A null text counts as empty: no words, null positions, empty labels.
    Repeated rows give a row each; other columns are ignored.
    """
    phrases = {**{p: (p, label, False) for p, label in notices.items()}, TAG: (TAG, None, False)}
    phrases.update({p: (p, label, True) for p, label in BASE_PHRASES.items()})

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase, found in phrases.items():
            automaton.add_word(f" {phrase} ", found)
        automaton.make_automaton()
        for batch in texts.pieces(batches):
            rows = []
            for value in texts.utf8(batch):
                words = (value or b"").translate(_FOLD).split()
                # Each byte becomes one character, so positions are bytes.
                line = b" " + b" ".join(words) + b" "
                places, base, named, expressions = [], set(), set(), []
                at = before = 0  # spaces before the last place found
                for end, (phrase, label, is_base) in automaton.iter(line.decode("latin-1")):
                    if is_base:
                        start = end - len(phrase)
                        # A longer phrase can end later and still start a little earlier.
                        before += line.count(b" ", at, start) - line.count(b" ", start, at)
                        at = start
                        places.append(before - 1)
                        base.add(label)
                    elif label:
                        named.add(label)
                    elif not expressions:
                        expressions = [p for m in _TAGGED.finditer(value.decode()) if (p := postfix(m[1]))]
                tagged = {x for e in expressions for x in operands(e)}
                evidence = 1.0 if tagged else 0.8 if named else 0.5 if base else 0.0
                if expressions:
                    verdict = all(evaluate(e, accepted) for e in expressions)
                else:
                    # A notice that names the licence more closely replaces its base label.
                    exact = named or base
                    verdict = exact <= accepted if exact else None
                rows.append(
                    (
                        len(words), len(places), min(places, default=None), max(places, default=None),
                        ",".join(sorted(base)), ",".join(sorted(base | named | tagged)), evidence, verdict,
                    )
                )
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "accepted"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
