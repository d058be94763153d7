"""License detection using key phrases and templates compiled into word-level automata.

A template marks which parts of a license are optional or variable. A text matches if it contains
all the remaining words, exactly and in order. The scan is a single pass with no shuffle. Automata
run only at positions where the next two words could start a match.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import ALPHANUMERIC, Strings, map_texts
from tillwise.llm.license_templates import LICENSE_TEMPLATES
from tillwise.llm.perfect_hash import PerfectHash

# Phrases that indicate licensing terms anywhere in a text, mapped to their labels.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

TEMPLATE_TOKEN_PATTERN = re.compile(r"<\w+:\d+>|[][{|}<>]|[^][{|}<>]+")

# ID for out-of-vocabulary words. Also labels wildcard transitions, which match any word.
UNKNOWN_WORD_ID = -1


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = KEY_PHRASES,
) -> DataFrame:
    """Scan each document's full text for licenses, returning one row per input row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Word positions
    are zero-based. The result has `doc_id` and these columns:

    - `n_words`: the word count;
    - `n_base`, `first_word`, `last_word`: the number of phrase matches, and the start positions of
      the first and last (null if there are none);
    - `base_labels`, `labels`: phrase labels only, and all labels; sorted and comma-separated;
    - `score`: 0 for no match and 0.5 for phrase matches only. The best template match scores 0.5
      plus half the fraction of its words that are fixed (non-wildcard);
    - `matches`: `label`, `start`, `n_words`, `n_fixed` and `is_phrase` for each match. For a given
      start and template, the match with the most fixed words is used, with ties going to the shortest.

    Null or empty text yields no words, no matches and empty labels.
    """
    match_schema = (
        "label: string, start: long, n_words: long, n_fixed: long, is_phrase: boolean"
    )
    scan_schema = f"n_words long, matches array<struct<{match_schema}>>"
    scanned = map_texts(
        documents.select("doc_id", "text"),
        _LicenseScanner(templates, phrases),
        scan_schema,
    )

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    def score_match(match: Column) -> Column:
        fixed_ratio = match["n_fixed"] / match["n_words"]
        return F.when(match["is_phrase"], 0.5).otherwise(0.5 + fixed_ratio / 2)

    phrase_matches = F.filter("matches", lambda match: match["is_phrase"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        join_labels(phrase_matches).alias("base_labels"),
        join_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", score_match)), F.lit(0.0)).alias(
            "score"
        ),
        "matches",
    )


class TemplateAutomaton:
    """Position automaton for a template: one state per word, no cycles or epsilon transitions.

    `vocabulary` maps words to IDs and is updated in place with any new words.
    """

    def __init__(self, template: str, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.edges: list[dict[int, list[int]]] = [{}]
        tokens = deque(TEMPLATE_TOKEN_PATTERN.findall(template))
        self.accepting = self._compile(tokens, {0})
        if tokens:
            raise ValueError(f"unexpected {tokens[0]!r} in template {template!r}")
        if 0 in self.accepting or UNKNOWN_WORD_ID in self.edges[0]:
            raise ValueError(f"a match must open with a fixed word: {template!r}")

    def openings(self) -> Iterator[tuple[int, int]]:
        """Yield all leading bigrams, with `UNKNOWN_WORD_ID` for a wildcard or absent second word."""
        for first_id, states in self.edges[0].items():
            for state in states:
                second_ids = (
                    [UNKNOWN_WORD_ID] if state in self.accepting else self.edges[state]
                )
                yield from ((first_id, second_id) for second_id in second_ids)

    def match(self, word_ids: np.ndarray) -> tuple[int, int] | None:
        """Return the total and fixed word counts of the best match at the start of `word_ids`."""
        active_states, best_match = {0: 0}, None
        for n_words, word_id in enumerate(map(int, word_ids), 1):
            next_states: dict[int, int] = {}
            for state, n_fixed in active_states.items():
                for symbol in {word_id, UNKNOWN_WORD_ID}:
                    for target in self.edges[state].get(symbol, ()):
                        next_states[target] = max(
                            next_states.get(target, 0),
                            n_fixed + (symbol != UNKNOWN_WORD_ID),
                        )
            if not next_states:
                break
            active_states = next_states
            n_fixed = max(
                (
                    active_states[state]
                    for state in active_states.keys() & self.accepting
                ),
                default=0,
            )
            if n_fixed > (best_match[1] if best_match else 0):
                best_match = n_words, n_fixed
        return best_match

    def _compile(self, tokens: deque[str], end_states: set[int]) -> set[int]:
        """Append tokens, up to a closing delimiter, to `end_states` and return the new end states."""
        while tokens and tokens[0] not in ("]", "|", "}", "<", ">"):
            token = tokens.popleft()
            if token == "[":
                end_states = end_states | self._alternatives(tokens, end_states, "]")
            elif token == "{":
                end_states = self._alternatives(tokens, end_states, "}")
            elif token.startswith("<"):
                last_states, end_states = end_states, set()
                for _ in range(int(token[1:-1].partition(":")[2])):
                    last_states = self._append(last_states, UNKNOWN_WORD_ID)
                    end_states |= last_states
            else:
                for word in (
                    Strings.of(pa.array([token])).lower().words(ALPHANUMERIC)[0]
                ):
                    word_id = self.vocabulary.setdefault(word, len(self.vocabulary))
                    end_states = self._append(end_states, word_id)
        return end_states

    def _alternatives(
        self, tokens: deque[str], start_states: set[int], closing_delimiter: str
    ) -> set[int]:
        end_states, delimiter = set(), "|"
        while delimiter == "|":
            end_states |= self._compile(tokens, start_states)
            delimiter = tokens.popleft() if tokens else None
        if delimiter != closing_delimiter:
            raise ValueError(f"a template lacks a closing {closing_delimiter!r}")
        return end_states

    def _append(self, end_states: set[int], word_id: int) -> set[int]:
        for state in end_states:
            self.edges[state].setdefault(word_id, []).append(len(self.edges))
        self.edges.append({})
        return {len(self.edges) - 1}


class _LicenseScanner:
    """Run all automata over a batch of texts. Phrases are compiled as templates without markup."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]
    ):
        vocabulary: dict[bytes, int] = {}
        patterns = [(label, phrase, True) for phrase, label in phrases.items()]
        patterns += [(label, template, False) for label, template in templates]
        compiled = [
            (label, TemplateAutomaton(text, vocabulary), is_phrase)
            for label, text, is_phrase in patterns
        ]
        self.words = PerfectHash(list(vocabulary))

        # The last row and column correspond to `UNKNOWN_WORD_ID`.
        self.can_open = np.zeros((len(vocabulary) + 1,) * 2, bool)
        self.opened_by = defaultdict(list)
        for label, automaton, is_phrase in compiled:
            for first_id, second_id in automaton.openings():
                self.can_open[
                    first_id, slice(None) if second_id == UNKNOWN_WORD_ID else second_id
                ] = True
            for first_id in automaton.edges[0]:
                self.opened_by[first_id].append((label, automaton, is_phrase))

    def __call__(self, texts: Strings) -> list:
        words, offsets = texts.lower().words(ALPHANUMERIC)
        word_ids = self.words.find(words)
        starts = np.flatnonzero(self.can_open[word_ids, np.roll(word_ids, -1)])
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for start, row in zip(starts, np.searchsorted(offsets, starts, "right") - 1):
            for label, automaton, is_phrase in self.opened_by[word_ids[start]]:
                if match := automaton.match(word_ids[start : offsets[row + 1]]):
                    matches[row].append(
                        (label, start - offsets[row], *match, is_phrase)
                    )
        return [np.diff(offsets), matches]
