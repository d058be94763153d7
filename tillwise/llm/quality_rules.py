"""Rule-based cleaning: classify each line, drop failing lines and reject texts that lose too much.

Everything runs as one SQL expression per row, so it needs no shuffle and no Python UDFs.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import let, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Repetition is measured over n-grams of 2 ** 3 words.
WINDOW_DOUBLINGS = 3

# Terminal punctuation at the end of a word, or a CJK, Indic or Arabic sentence terminator.
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟۔]"""
NOISE_CHAR_PATTERN = r"[!?#*$%&@^~=_{}<>]"
MENU_SEPARATOR_PATTERN = r"[|•·›→]| [>»/] "

# Common link text in site navigation menus.
MENU_ITEMS = (
    "home",
    "menu",
    "about us",
    "contact us",
    "log in",
    "login",
    "sign in",
    "sign up",
    "search",
    "next page",
    "previous page",
    "read more",
    "click here",
    "back to top",
    "skip to content",
    "share this",
)

# Common phrases in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Line and document quality thresholds. A failing line is attributed to the first rule it violates.

    - navigation: the line is only a menu item, or has two or more separators between items that
      average at most `menu_item_chars` characters;
    - boilerplate: it contains a boilerplate phrase and has at most `boilerplate_chars` characters;
    - punctuation: it has no sentence terminator, or has three or more noise characters that make
      up more than `max_noise_percent` of its length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 40
    max_noise_percent: int = 10
    menu_item_chars: int = 30
    boilerplate_chars: int = 200
    menu_items: tuple[str, ...] = MENU_ITEMS
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id` and the following full-text quality metrics and flags for each input row.

    - `n_words`, `word_chars`, `n_symbols`: counts of words (split on ASCII whitespace), their code
      points, and characters matching `SYMBOL_PATTERN`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once;
    - `base_failed`: the text has too few words, or too many repeated words;
    - `n_<rule>_lines`, `lost_share`: failing lines per rule, and their share of line characters;
    - `clean_text`: the text with failing lines removed. Blank lines are always preserved;
    - `kept`: `base_failed` is false and the share removed is within `max_lost_percent`.

    A null or empty text has zero counts and an empty `clean_text`, and is not kept.
    """
    return documents.select("doc_id", F.inline(F.array(_build_assessment(rules))))


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass `assess_quality`, with all columns and failing lines removed from `text`."""
    # The generator keeps the optimizer from copying the whole expression into the filter.
    assessed = documents.select(
        F.struct("*").alias("document"),
        F.explode(F.array(_build_assessment(rules))).alias("verdict"),
    )
    cleaned = F.col("document").withField("text", F.col("verdict.clean_text"))
    return (
        assessed.filter("verdict.kept")
        .select(cleaned.alias("document"))
        .select("document.*")
    )


def _build_assessment(rules: QualityRules) -> Column:
    def apply_thresholds(metrics: Column) -> Column:
        words, lines = metrics["words"], metrics["lines"]
        is_repetitive = (
            100 * words["n_repeat_words"] > rules.max_repeat_percent * words["n_words"]
        )
        base_failed = (words["n_words"] < rules.min_words) | is_repetitive
        exceeds_max_lost = (
            100 * lines["lost_chars"] > rules.max_lost_percent * lines["chars"]
        )
        return _named_struct(
            n_words=words["n_words"],
            word_chars=words["word_chars"],
            n_symbols=F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)).cast(
                "long"
            ),
            n_dup_lines=lines["n_dup_lines"],
            n_repeat_words=words["n_repeat_words"],
            base_failed=base_failed,
            kept=~base_failed & ~exceeds_max_lost,
            **{f"n_{rule}_lines": lines[rule] for rule in LINE_RULES},
            lost_share=lines["lost_chars"] / F.greatest(lines["chars"], F.lit(1)),
            clean_text=lines["clean_text"],
        )

    classified_lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: _named_struct(text=line, kind=_classify_line(line, rules)),
    )
    all_words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    text_metrics = _named_struct(
        words=let(all_words, _compute_word_metrics),
        lines=let(classified_lines, _compute_line_metrics),
    )
    return let(text_metrics, apply_thresholds)


def _classify_line(line: Column, rules: QualityRules) -> Column:
    """Return 'blank', 'prose', or the name of the first rule that the line violates."""
    length = F.length(line).cast("long")
    is_menu = let(
        F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)).cast("long"),
        lambda n: (n >= 2) & (length <= rules.menu_item_chars * (n + 1)),
    )
    is_link = line.rlike(rf"^\W*+{_build_phrase_regex(rules.menu_items)}\W*+$")
    is_boilerplate = (length <= rules.boilerplate_chars) & line.rlike(
        _build_phrase_regex(rules.boilerplate)
    )
    is_noisy = let(
        F.regexp_count(line, F.lit(NOISE_CHAR_PATTERN)).cast("long"),
        lambda n: (n >= 3) & (100 * n > rules.max_noise_percent * length),
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), "blank")
        .when(is_link | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        .otherwise("prose")
    )


def _compute_line_metrics(lines: Column) -> Column:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(lines, lambda line: line["kind"].isin(*kinds))["text"]

    def count_chars(texts: Column) -> Column:
        return F.aggregate(
            texts, F.lit(0).cast("long"), lambda acc, text: acc + F.length(text)
        )

    non_blank_lines = filter_by_kind("prose", *LINE_RULES)
    return _named_struct(
        n_dup_lines=(
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("long"),
        chars=count_chars(non_blank_lines),
        lost_chars=count_chars(filter_by_kind(*LINE_RULES)),
        clean_text=F.array_join(filter_by_kind("prose", "blank"), "\n"),
        **{rule: F.size(filter_by_kind(rule)).cast("long") for rule in LINE_RULES},
    )


def _compute_word_metrics(words: Column) -> Column:
    windows = words
    for level in range(WINDOW_DOUBLINGS):
        windows = _zip_with_offset(
            windows, 2**level, lambda left, right: F.xxhash64(left, right)
        )
    return _named_struct(
        n_words=F.size(words).cast("long"),
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_repeat_words=let(windows, _count_words_in_repeated_ngrams).cast("long"),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting by hash finds duplicates in O(n log n)."""
    width = 2**WINDOW_DOUBLINGS
    sorted_ngrams = F.sort_array(
        F.transform(
            windows, lambda ngram_hash, pos: _named_struct(hashed=ngram_hash, at=pos)
        )
    )
    duplicate_pairs = _zip_with_offset(
        sorted_ngrams,
        1,
        lambda a, b: F.when(a["hashed"] == b["hashed"], F.array(a["at"], b["at"])),
    )
    starts = F.sort_array(
        F.flatten(F.filter(duplicate_pairs, lambda pair: pair.isNotNull()))
    )
    increments = _zip_with_offset(
        starts, 1, lambda start, next_start: F.least(next_start - start, F.lit(width))
    )
    n_covered = F.aggregate(increments, F.lit(width), lambda acc, n: acc + n)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        n_covered
    )


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one `offset` positions later, if it exists."""

    def zip_slices(array: Column) -> Column:
        n_pairs = F.greatest(F.size(array) - offset, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, n_pairs), F.slice(array, offset + 1, n_pairs), combine
        )

    return let(values, zip_slices)


def _build_phrase_regex(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
