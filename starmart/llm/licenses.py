"""Detect license statements with prioritized regex rules, using DataFrame expressions and no shuffle.

A single-pass keyword prefilter selects the rules to evaluate for each text. A detection contained in
another of equal or higher priority is suppressed, so "GNU Lesser General Public License" does not
also produce a GPL finding, and "not released under the MIT License" produces no finding.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import let, restore_columns, stash_columns, text_or_empty
from starmart.llm.license_rules import BASE_PHRASES, CONFIDENCE, RULES, Rule

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_RULES_SCHEMA = "array<struct<label:string,keywords:array<string>,pattern:string,priority:int,precedence:int>>"
_FINDINGS_SCHEMA = (
    "array<struct<label:string,first_word:int,last_word:int,confidence:double>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document's full text and add license detection columns. Word indices are zero-based.

    - ``n_words``: the number of words (runs of digits, letters and non-ASCII characters, ASCII-lowercased);
    - ``n_base`` and ``base_labels``: the number of `BASE_PHRASES` matches, and their labels;
    - ``first_word`` and ``last_word``: the start indices of the first and last such match, or null if none;
    - ``findings``: the first unsuppressed detection for each label and confidence, with its word span;
    - ``labels``: the sorted, distinct labels from ``base_labels`` and ``findings``;
    - ``score``: the highest confidence in ``findings``, or 0 if there are none.

    Null text is treated as empty. When two detections have the same span, the higher priority wins, then
    the earlier rule. Rows are scanned independently, and existing columns with these names are replaced.
    """
    words = F.regexp_extract_all(
        F.translate(text_or_empty(), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        F.lit(_WORD_PATTERN),
        0,
    )
    df = _with_columns_evaluated_once(
        stash_columns(docs, text=F.col("text")), words=words
    )
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    df = _with_columns_evaluated_once(
        df,
        n_words=F.size("words").cast("long"),
        joined=F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")),
        keywords=F.array_intersect("words", _array_literal(keywords, "array<string>")),
    )

    base_label_exprs = [
        F.when(F.col("joined").contains(f" {phrase} "), label)
        for phrase, label in BASE_PHRASES.items()
    ]
    df = _with_columns_evaluated_once(
        df,
        base_labels=F.sort_array(F.array_compact(F.array(*base_label_exprs))),
        findings=F.when(
            F.size("keywords") > 0, _drop_suppressed(_detect_licenses(rules))
        ).otherwise(_array_literal([], _FINDINGS_SCHEMA)),
    )
    base_starts = _find_match_spans(F.lit(_whole_word_pattern("|".join(BASE_PHRASES))))[
        "first_word"
    ]
    df = _with_columns_evaluated_once(
        df,
        base_starts=F.when(F.size("base_labels") > 0, base_starts).otherwise(F.array()),
    )
    return restore_columns(
        docs,
        df,
        n_words=F.col("n_words"),
        n_base=F.size("base_starts").cast("long"),
        first_word=F.array_min("base_starts").cast("long"),
        last_word=F.array_max("base_starts").cast("long"),
        base_labels=F.col("base_labels"),
        labels=F.sort_array(F.array_union("base_labels", "findings.label")),
        score=F.coalesce(F.array_max("findings.confidence"), F.lit(0.0)),
        findings=F.col("findings"),
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so Catalyst cannot inline their expressions into later filters or projections."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _array_literal(values: list, data_type: str) -> Column:
    """Build an array column from a single JSON literal, regardless of the list's length."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _whole_word_pattern(pattern: str) -> str:
    return f" ({pattern})(?= )"


def _find_match_spans(pattern: Column) -> Column:
    """Return the first and last word index of each match.

    Matches are wrapped in ``<`` and ``>``, which never occur in words, to map character offsets to word indices.
    """

    def extract_spans(words: Column) -> Column:
        def find_marker_indices(marker: str) -> Column:
            return F.array_compact(
                F.transform(words, lambda word, i: F.when(word.contains(marker), i - 1))
            )

        return F.arrays_zip(
            find_marker_indices("<").alias("first_word"),
            find_marker_indices(">").alias("last_word"),
        )

    return let(
        F.split(F.regexp_replace("joined", pattern, F.lit(" <$1>")), " "), extract_spans
    )


def _detect_licenses(rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules that pass the keyword prefilter.

    Detections are sorted so that each comes after any detection that could suppress it.
    """
    rule_records = [
        rule._asdict() | {"pattern": _whole_word_pattern(rule.pattern), "precedence": i}
        for i, rule in enumerate(rules)
    ]

    def matches_text(rule: Column) -> Column:
        return F.when(
            F.arrays_overlap(rule["keywords"], "keywords"),
            F.regexp_like("joined", rule["pattern"]),
        )

    def build_detections(rule: Column) -> Column:
        return F.transform(
            _find_match_spans(rule["pattern"]),
            lambda match: F.struct(
                match["first_word"].alias("first_word"),
                (-match["last_word"]).alias("longest_first"),
                (-rule["priority"]).alias("strongest_first"),
                rule["precedence"].alias("precedence"),
                rule["label"].alias("label"),
            ),
        )

    return F.sort_array(
        F.flatten(
            F.transform(
                F.filter(_array_literal(rule_records, _RULES_SCHEMA), matches_text),
                build_detections,
            )
        )
    )


def _drop_suppressed(detections: Column) -> Column:
    """Drop suppressed and unlabeled detections and deduplicate by label and confidence, in a single pass.

    For each priority, the accumulator tracks the maximum end index of detections with at least that priority.
    """

    def merge_detection(acc: Column, detection: Column) -> Column:
        last_word = -detection["longest_first"]
        priority = -detection["strongest_first"]
        label = detection["label"]
        confidence = F.lit(list(CONFIDENCE))[priority]
        finding = F.struct(label, detection["first_word"], last_word, confidence)
        is_duplicate = F.exists(
            acc["found"],
            lambda existing: (existing["label"] == label)
            & (existing["confidence"] == confidence),
        )
        should_keep = (
            (acc["reach"][priority] < last_word) & label.isNotNull() & ~is_duplicate
        )
        max_ends = F.transform(
            acc["reach"],
            lambda max_end, i: F.greatest(max_end, F.when(i <= priority, last_word)),
        )
        findings = F.when(
            should_keep, F.concat(acc["found"], F.array(finding).cast(_FINDINGS_SCHEMA))
        ).otherwise(acc["found"])
        return F.struct(max_ends.alias("reach"), findings.alias("found"))

    initial_state = F.struct(
        F.lit([-1] * len(CONFIDENCE)).alias("reach"),
        _array_literal([], _FINDINGS_SCHEMA).alias("found"),
    )
    return F.aggregate(detections, initial_state, merge_detection)["found"]
