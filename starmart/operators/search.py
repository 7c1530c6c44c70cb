"""Whole-word search with required, alternative and excluded terms, in a single scan without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize_text, normalize_literal

# A word is a maximal run of letters, combining marks, digits and underscores. Java lookbehind only works on
# full code points if the pattern itself contains a supplementary (non-BMP) character, so one is included.
_WORD_CHARACTER = "[\\p{L}\\p{M}\\p{Nd}_\U00020000]"


@dataclass(frozen=True)
class SearchQuery:
    """A query for text that contains all of ``all_of``, any of ``any_of`` if given, and none of ``none_of``.

    Matching ignores case and accents. Words in ``stop_words`` or shorter than ``min_length`` never
    match, so requiring one returns no results and excluding one has no effect.
    """

    all_of: Sequence[str] = ()
    any_of: Sequence[str] = ()
    none_of: Sequence[str] = ()
    min_length: int = 3
    stop_words: Collection[str] = ()

    def __post_init__(self) -> None:
        if not self.all_of and not self.any_of:
            raise ValueError("A search needs a required or an alternative word")
        for term in (*self.all_of, *self.any_of, *self.none_of):
            if not term or re.search(r"[\x00-/:-@\[-^`{-\x7f\s]", term):
                raise ValueError(f"The search term {term!r} is not a single word")

    def findable(self, terms: Sequence[str]) -> list[str]:
        """Return the normalized ``terms``, excluding stop words and words below the minimum length."""
        stop_words = {normalize_literal(word) for word in self.stop_words}
        words = {normalize_literal(term) for term in terms}
        return sorted(
            word for word in words - stop_words if len(word) >= max(self.min_length, 1)
        )


def search(
    df: DataFrame, columns: Sequence[str], queries: Mapping[int, SearchQuery]
) -> DataFrame:
    """Return one row for each input row and query that it matches, identified by ``search_id``.

    ``hits`` counts the occurrences of the query's required and alternative terms in ``columns``.
    """
    vocabulary = {
        word
        for query in queries.values()
        for word in query.findable([*query.all_of, *query.any_of, *query.none_of])
    }
    matched_words = F.regexp_extract_all(
        normalize_text(F.concat_ws(" ", *columns)),
        F.lit(_whole_word_pattern(vocabulary)),
        0,
    )
    results = F.array(
        *(
            _match_result(search_id, query, F.col("_found"))
            for search_id, query in queries.items()
        )
    )
    return df.withColumn("_found", matched_words).select(
        *df.columns, F.inline(F.array_compact(results))
    )


def _whole_word_pattern(words: Collection[str]) -> str:
    """Build a regex for any of ``words``. A first-letter lookahead skips the costlier checks at most positions."""
    if not words:
        return "(?!)"
    initials = "".join(sorted({word[0] for word in words}))
    return f"(?=[{initials}])(?<!{_WORD_CHARACTER})(?:{'|'.join(sorted(words))})(?!{_WORD_CHARACTER})"


def _match_result(search_id: int, query: SearchQuery, matched_words: Column) -> Column:
    def count_hits(terms: Sequence[str]) -> Column:
        return F.size(
            F.filter(matched_words, lambda word: word.isin(query.findable(terms)))
        )

    required_groups = [[term] for term in query.all_of] + (
        [query.any_of] if query.any_of else []
    )
    is_match = reduce(
        and_,
        (count_hits(terms) > 0 for terms in required_groups),
        count_hits(query.none_of) == 0,
    )
    hits = count_hits([*query.all_of, *query.any_of])
    return F.when(
        is_match, F.struct(F.lit(search_id).alias("search_id"), hits.alias("hits"))
    )
