"""Detect and redact secrets using only DataFrame functions, pairing up the parts of a credential.

A credential often has several parts: an identifier, a secret and an endpoint. *Strong* patterns are reported
wherever they match. *Weak* patterns, such as a short password or a user name, are common in harmless text. They
are reported only if an interval join finds a complementary part nearby in the same paragraph: a secret needs an
identifier or an endpoint, and vice versa. Only matches are shuffled, never the text itself. Offsets are 0-based
code point positions, and end offsets are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.columns import bind_once, name_at
from foldline.llm.expressions import extract_spans
from foldline.llm.tables import join_result
from foldline.runtime import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one part of a credential.

    ``group`` captures the sensitive value, which must end the match and be at least ``min_chars`` long.
    """

    name: str
    part: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    is_strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_TOKEN_CHAR_CLASS}*[{char_range}])" for char_range in ("0-9", "a-z", "A-Z")
)


def _key_value_pattern(key_pattern: str, value_char_class: str) -> str:
    """Build a regex that matches a key-value assignment and captures the value in group 2."""
    return (
        f"(?i)(?<![A-Za-z0-9])({key_pattern}){_ASSIGNMENT_PATTERN}({value_char_class}+)"
    )


CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        8,
        True,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", is_strong=True),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{32,}", is_strong=True),
    CredentialPattern(
        "passphrase",
        SECRET,
        _key_value_pattern(
            "pass(?:word|wd)?|pwd|pin|secret|token|key", r"""[^\s"',;\[]"""
        ),
        2,
        4,
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}{{20}}){_MIXED_CHARS_LOOKAHEAD}{_TOKEN_CHAR_CLASS}+=*",
    ),
    CredentialPattern("url_password", SECRET, r"://[^\s/:@]+:([^\s/@\[]+)(?=@)", 1),
    CredentialPattern(
        "account",
        IDENTIFIER,
        _key_value_pattern(
            "user(?:_?name)?|login|account|(?:user|client|app|key)_?id", r"[\w.@-]"
        ),
        2,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _key_value_pattern("host(?:name)?|server|endpoint", r"[\w.:-]"),
        2,
        3,
    ),
    CredentialPattern("url", ENDPOINT, r"://(?:[^\s/@]+@)?([\w.-]+(?::[0-9]+)?)", 1),
    CredentialPattern("blank_line", BOUNDARY, r"\n[\x20\t\r]*\n"),
)

_DOCUMENT_KEY_COLUMNS = ["id_hash", "text_hash"]
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long, is_strong: boolean>>"


def _document_key() -> dict[str, Column]:
    """Return non-null join keys that distinguish rows with the same id but different text."""
    return {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}


def _kind_filter(predicate) -> Column:
    return F.col("kind_no").isin(
        [index for index, kind in enumerate(CREDENTIAL_PATTERNS) if predicate(kind)]
    )


def _find_matches(text: Column, kind_index: int) -> Column:
    """Return the match, value and preceding gap lengths for a pattern's leftmost non-overlapping matches."""
    kind = CREDENTIAL_PATTERNS[kind_index]
    matches = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0).alias("match"),
        F.regexp_extract_all(text, F.lit(kind.pattern), kind.group).alias("value"),
        F.split(text, kind.pattern).alias("gap"),
    )

    def to_lengths(entry: Column, match_index: Column) -> Column:
        lengths = [
            F.length(entry[name]).alias(name) for name in ("match", "value", "gap")
        ]
        return F.struct(
            F.lit(kind_index).alias("kind_no"), match_index.alias("match_no"), *lengths
        )

    # Most texts have no match, and a substring check for "=" or ":" is the cheapest way to rule them out.
    may_match = (
        text.contains("=") | text.contains(":")
        if _ASSIGNMENT_PATTERN in kind.pattern
        else F.lit(True)
    )
    return F.when(
        may_match & text.rlike(kind.pattern), F.transform(matches, to_lengths)
    ).otherwise(F.array())


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match with ``kind_no``, ``start``, ``value_start``, ``end`` and ``scope`` (paragraph index)."""
    all_matches = F.concat(
        *[
            _find_matches(F.col("text"), kind_index)
            for kind_index in range(len(CREDENTIAL_PATTERNS))
        ]
    )
    keys = [key.alias(name) for name, key in _document_key().items()]
    matches = docs.select(*keys, F.inline_outer(all_matches)).dropna(subset="match")
    kind_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS, "kind_no").orderBy(
        "match_no"
    )
    is_boundary = _kind_filter(lambda kind: kind.part == BOUNDARY)
    return (
        matches.repartition(*_DOCUMENT_KEY_COLUMNS)
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("match")).over(kind_window))
        .withColumns(
            {
                "start": F.col("end") - F.col("match"),
                "value_start": F.col("end") - F.col("value"),
            }
        )
        .withColumn(
            "scope",
            F.count_if(is_boundary).over(
                Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("start")
            ),
        )
        .filter(
            ~is_boundary
            & (
                F.col("value")
                >= F.lit([kind.min_chars for kind in CREDENTIAL_PATTERNS])[
                    F.col("kind_no")
                ]
            )
        )
        .select(
            *_DOCUMENT_KEY_COLUMNS, "scope", "kind_no", "start", "value_start", "end"
        )
    )


def _filter_paired_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Keep weak matches that have a complementary match within ``max_distance`` characters.

    Weak matches covered by a strong match are dropped. Offsets are binned by ``max_distance``, which turns the
    interval join into an equi-join with few matches per key.
    """

    def explode_bins(margin: int) -> Column:
        first_bin = F.floor((F.col("start") - margin) / max_distance)
        last_bin = F.floor((F.col("end") + margin) / max_distance)
        return F.explode(F.sequence(first_bin, last_bin))

    other = F.struct("start", "value_start", "end", "is_secret", "is_strong").alias(
        "other"
    )
    nearby_pairs = (
        matches.filter(~F.col("is_strong"))
        .withColumn("cell", explode_bins(max_distance))
        .join(
            matches.select(
                *_DOCUMENT_KEY_COLUMNS, "scope", other, explode_bins(0).alias("cell")
            ),
            [*_DOCUMENT_KEY_COLUMNS, "scope", "cell"],
        )
        .filter(
            f"other.start <= end + {max_distance} AND start <= other.end + {max_distance}"
        )
    )
    is_complementary = F.expr(
        "is_secret != other.is_secret AND (other.end <= value_start OR end <= other.value_start)"
    )
    is_covered = F.expr(
        "other.is_strong AND other.value_start <= value_start AND end <= other.end"
    )
    flagged = nearby_pairs.groupBy(*matches.columns).agg(
        (F.bool_or(is_complementary) & ~F.bool_or(is_covered)).alias("is_linked")
    )
    return flagged.filter("is_linked").drop("is_linked")


def _find_secret_spans(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``spans`` of each document with at least one finding."""
    if max_distance < 1:
        raise ValueError("Parts must be allowed to lie at least one character apart.")
    flags = {
        "is_strong": _kind_filter(lambda kind: kind.is_strong),
        "is_secret": _kind_filter(lambda kind: kind.part == SECRET),
    }
    matches = materialize(_extract_matches(docs)).withColumns(flags)
    findings = matches.filter("is_strong").unionByName(
        _filter_paired_matches(matches, max_distance)
    )
    kind_name = name_at([kind.name for kind in CREDENTIAL_PATTERNS], "kind_no").alias(
        "kind"
    )
    sortable_span = F.struct(
        "start",
        "kind_no",
        F.struct(kind_name, "start", "end", "value_start", "is_strong").alias("span"),
    )
    return findings.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    )


def scan_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Add a ``spans`` column with each finding's ``kind``, ``start``, ``end``, ``value_start`` and ``is_strong``.

    A span covers the whole match, and the value is its suffix. Spans are sorted by start offset, then by their
    order in ``CREDENTIAL_PATTERNS``. Texts are scanned in full; null and empty texts have no spans. All rows are
    kept, and duplicate rows get the same spans. An existing ``spans`` column is replaced; all other columns are
    preserved.
    """
    joined = join_result(docs, _find_secret_spans(docs, max_distance), _document_key())
    row_with_spans = F.col("row").withField(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    )
    return joined.select(row_with_spans.alias("row")).select("row.*")


def redact_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Replace every value found by ``scan_secrets`` with ``[REDACTED]``, preserving all rows and columns.

    Overlapping or adjacent values are merged into one redaction. Texts without findings, including nulls, are
    unchanged.
    """
    # With starts and ends sorted independently, the text to keep lies exactly between an end and the next start.
    gap_starts = F.array_prepend(F.sort_array("spans.end"), F.lit(0).cast("long"))
    gap_ends = F.array_append(
        F.sort_array("spans.value_start"), F.length("row.text").cast("long")
    )
    gaps = F.filter(
        F.arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap, index: (gap["start"] < gap["end"])
        | (index == 0)
        | (index == F.size("spans")),
    )
    segments = bind_once(
        gaps, lambda gap_spans: extract_spans(F.col("row.text"), gap_spans)
    )
    redacted = F.when(F.col("spans").isNotNull(), F.array_join(segments, REDACTED))
    joined = join_result(docs, _find_secret_spans(docs, max_distance), _document_key())
    return joined.select(
        F.col("row").withField("text", F.coalesce(redacted, "row.text")).alias("row")
    ).select("row.*")
