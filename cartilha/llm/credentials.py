"""Secrets in documents, and the other parts of the credentials that they belong to.

Some strings are a finding on their own, such as a long value assigned to ``token``. Others are common in harmless
text: a user name, an address, a short password, a random-looking word. Such a weak candidate is reported only if a
complementary part stands near it: a secret near an identifier or an endpoint, or one of those near a secret.

One pass over the texts finds the candidates. They are linked by an interval join, so texts are never shuffled.
"""

import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.llm.frames import doc_id, text_or_empty
from cartilha.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """One kind of part. Its spans are the leftmost, non-overlapping matches of ``pattern``.

    A match is dropped unless its last group, or without groups all of it, begins with a match of ``check``.
    Patterns treat only ASCII as letters, and must be valid for both Python and RE2.
    """

    kind: str
    role: str
    is_strong: bool
    pattern: str
    check: str = ""

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if re.match(self.check, match[match.re.groups]):
                yield match.span()


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_CHAR_PATTERN = r"""[^\x00-\x20"'<>,;]"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        ".{8}",
    ),
    Detector("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, True, r"[0-9a-f]{32,}"),
    Detector(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)(?:user(?:name)?|login|(?:client|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
    ),
    Detector(
        "password",
        SECRET,
        False,
        rf"(?i)(?:password|passwd|pwd|secret){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}}",
    ),
    Detector(
        "opaque",
        SECRET,
        False,
        r"[A-Za-z0-9+/_-]{30,}={0,2}",
        r"(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
    ),
    Detector("userinfo", SECRET, False, r"//[^\x00-\x20/:@]+:[^\x00-\x20/@]+@"),
    Detector(
        "url", ENDPOINT, False, rf"[a-z][a-z0-9+]{{1,15}}://{_VALUE_CHAR_PATTERN}+"
    ),
    Detector(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[a-z0-9-]+\.[a-z0-9.:-]+",
    ),
)

# A scope ends at a blank line, and before the [section] header of a settings file.
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")

_CANDIDATES_SCHEMA = (
    "doc_id bigint, "
    "parts array<struct<start: bigint, detector: int, end: bigint, kind: string, role: string, is_strong: boolean, "
    "scope: int>>"
)


def scan_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 256
) -> DataFrame:
    """For each row: ``doc_id`` and ``spans``, its findings by start and then in the order of ``detectors``.

    A span has ``start`` and ``end`` (code points, end excluded), ``kind``, ``role``, ``is_strong``, the number of
    its ``scope``, and ``is_linked``: whether a complementary part of the same scope lies within ``reach`` code
    points. Strong parts are always reported, weak ones only if they are linked and add to what is known.

    Texts count whole, however long; a null or empty text has no spans. Each row is scanned on its own, even if its
    id is null or repeated. Other columns are ignored, and no rows give no rows. Calling this runs a job.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_CANDIDATES_SCHEMA))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # RE2 tells quickly which texts have a match at all, though not where.
            matching = [
                pc.match_substring_regex(batch["text"], each.pattern).to_pylist()
                for each in detectors
            ]
            parts = [
                (
                    _find_candidates(
                        text.as_py(), list(compress(enumerate(detectors), matches))
                    )
                    if any(matches)
                    else []
                )
                for text, *matches in zip(batch["text"], *matching, strict=True)
            ]
            yield pa.record_batch([batch["doc_id"], parts], arrow_schema)

    scanned = docs.select(doc_id(), text_or_empty()).mapInArrow(
        find, _CANDIDATES_SCHEMA
    )
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    parts = _with_links(scanned.select("row", F.inline("parts")), reach)
    span = F.struct(
        "start", "end", "kind", "role", "is_strong", "scope", "is_linked"
    ).alias("span")
    in_order = F.sort_array(F.collect_list(F.struct("start", "detector", span)))
    findings = (
        parts.where("is_strong OR is_linked")
        .groupBy("row")
        .agg(in_order.span.alias("spans"))
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _find_candidates(
    text: str, detectors: Sequence[tuple[int, Detector]]
) -> list[tuple]:
    """The parts of one text, without weak ones that repeat a strong span or are a stretch of an address."""
    found = [
        (start, number, end, detector)
        for number, detector in detectors
        for start, end in detector.spans(text)
    ]
    strong = {(start, end) for start, _, end, detector in found if detector.is_strong}
    address_edges = [
        edge
        for start, _, end, detector in found
        if detector.kind == "url"
        for edge in (start, end)
    ]
    scope_ends = [match.end() for match in _SCOPE_END.finditer(text)]
    return [
        (
            start,
            number,
            end,
            detector.kind,
            detector.role,
            detector.is_strong,
            bisect(scope_ends, start),
        )
        for start, number, end, detector in found
        if detector.is_strong
        or not (
            (start, end) in strong
            or detector.kind == "opaque"
            and bisect(address_edges, start) % 2
        )
    ]


def _with_links(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``is_linked``. Parts meet only in cells of the text, so a text full of them makes no quadratic join."""

    def cells(margin: int) -> Column:
        first, last = (
            F.floor(edge / max(reach, 1))
            for edge in (F.col("start") - margin, F.col("end") + margin)
        )
        return F.explode(F.sequence(first, last))

    own = parts.withColumn("cell", cells(reach)).alias("own")
    other = parts.withColumn("cell", cells(0)).alias("other")
    complements = [
        *[
            F.col(f"own.{name}") == F.col(f"other.{name}")
            for name in ("row", "scope", "cell")
        ],
        (F.col("own.role") == SECRET) != (F.col("other.role") == SECRET),
        F.col("other.start") <= F.col("own.end") + reach,
        F.col("own.start") <= F.col("other.end") + reach,
    ]
    met = own.join(other, complements, "left")
    return met.groupBy([f"own.{name}" for name in parts.columns]).agg(
        (F.count("other.row") > 0).alias("is_linked")
    )
