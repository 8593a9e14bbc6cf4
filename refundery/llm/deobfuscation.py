"""Deobfuscation of leetspeak, letter spacing and repeated characters by noisy-channel decoding.

Each character can be kept, replaced by a lookalike letter, or deleted as a repeat or a separator
inside a word. These candidates form a lattice, each with a cost for how unlikely the obfuscation is.
Viterbi finds the path with the lowest combined cost under the channel and a character 4-gram model
of the corpus, so `1d10t`, `i.d.i.o.t` and `idiooot` decode to the same word while `book` and `2024`
are unchanged.

Whitespace can be deleted between isolated characters, as in `i. d. i. o. t`, and where the model
finds the surrounding letters far more likely as one word, as in `id iot`. Elsewhere it ends a word
and resets the context, so a text splits into short spans that are deduplicated before decoding.
"""

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.llm.batches import (
    ASCII_SPACE,
    SegmentRewriter,
    TextFunction,
    build_byte_mask,
    iter_chunks,
    enumerate_groups,
    to_flat_bytes,
    from_flat_bytes,
    map_texts,
    sizes_to_offsets,
    prepare_text_tasks,
    iter_slices,
    is_run_start,
    text_or_empty,
)

# Maps each leetspeak digit or symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "(": "c",
}

# Channel costs in nats. Keeping a character unchanged is otherwise free.
_SUBSTITUTION_COST = 2.0
_DOUBLING_COST = 4.0
_STRETCHING_COST = 0.5
_SYMBOL_DELETION_COST = 1.5
_SPACING_AS_BOUNDARY_COST = 2.5
_LEETSPEAK_AS_BOUNDARY_COST = 4.0
_SPLITTING_COST = 8.0

# The model's 32 symbols: the word boundary, a to z, any digit, and four buckets for other letters.
_SYMBOLS, _ORDER = 32, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_BOUNDARY, _DIGIT, _OTHER_LETTERS = 0, 27, 28

_NOTHING = 0
_SPACE = ord(" ")
_ANY_SIGN = ord("_")
_MAX_LETTER_SPACING = 3
_LATTICE_BATCH_CHARS = 200_000

_IS_SPACE = build_byte_mask(ASCII_SPACE)


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model, stored as a flat table of costs in nats indexed by context and next symbol."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from 4-gram counts using interpolated Witten-Bell smoothing."""
        probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            num_successors = np.count_nonzero(
                ngram_counts, axis=-1, keepdims=True
            ).clip(1)
            probabilities = (ngram_counts + num_successors * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_successors
            )
        costs = -np.log(probabilities).astype(np.float32).ravel()
        # Consecutive boundaries count as one, so the extra ones cost nothing.
        costs[_BOUNDARY] = 0
        return cls(costs)

    def restore(self, text: Column | str) -> Column:
        """Decode `text` to its most likely words, lowercased and single-spaced. Null becomes an empty string."""
        return F.trim(map_texts(text, "string", self.restorer))

    def restorer(self) -> TextFunction:
        """Return a function that deobfuscates texts within a task, emitting a space after each word."""
        rewriter = SegmentRewriter(self._restore_spans)
        return lambda texts: rewriter(*self._spans(texts)).view(pa.string())

    def _spans(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the right-padded texts and the byte offsets of whitespace that is a definite word boundary."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()), " " * (_MAX_LETTER_SPACING + 1), ""
        )
        symbols = _to_symbols(_fold_code_points(padded))
        data, _ = to_flat_bytes(padded)
        char_starts = _find_character_starts(data)
        is_space = _IS_SPACE[data[char_starts]]
        is_space[_find_spaces_between_single_chars(is_space, symbols != _BOUNDARY)] = (
            False
        )
        space_positions = np.flatnonzero(is_space)
        return (
            padded,
            char_starts[
                space_positions[
                    self._savings_without(symbols, space_positions) <= _SPLITTING_COST
                ]
            ],
        )

    def _savings_without(
        self, symbols: np.ndarray, space_positions: np.ndarray
    ) -> np.ndarray:
        """Return the cost in nats saved by deleting each space, or 0 if it does not separate two words."""
        joined_ngrams, split_ngrams = np.zeros((2, len(space_positions)), np.int32)
        in_word = np.ones(len(space_positions), bool)
        for lag in range(1, _ORDER):
            prev_symbols = symbols[space_positions - lag]
            in_word &= prev_symbols != _BOUNDARY
            joined_ngrams += (prev_symbols * in_word) * np.int32(_SYMBOLS ** (lag - 1))
        in_word = (joined_ngrams != 0) & (
            symbols.take(space_positions + 1, mode="clip") != _BOUNDARY
        )
        savings = self.costs[joined_ngrams * _SYMBOLS + _BOUNDARY] * in_word
        for lead in range(1, _ORDER):
            next_symbols = symbols.take(space_positions + lead, mode="clip")
            joined_ngrams = joined_ngrams % _NUM_CONTEXTS * _SYMBOLS + next_symbols
            split_ngrams = split_ngrams * _SYMBOLS + next_symbols
            savings += (self.costs[split_ngrams] - self.costs[joined_ngrams]) * in_word
            in_word &= next_symbols != _BOUNDARY
        return savings

    def _restore_spans(self, spans: pa.Array) -> pa.Array:
        characters, sizes, span_offsets = _build_lattices(spans)
        offsets = sizes_to_offsets(sizes)
        decoded = _get_literal_characters(characters)
        is_ambiguous = _is_ambiguous(characters, offsets)
        positions = np.flatnonzero(np.repeat(is_ambiguous, sizes))
        sizes = sizes[is_ambiguous]
        for batch in iter_slices(sizes, _LATTICE_BATCH_CHARS):
            batch_positions, positions = np.split(positions, [sizes[batch].sum()])
            decoded[batch_positions] = self._viterbi(
                *_build_candidates(characters[batch_positions], sizes[batch]),
                sizes[batch],
            )
        output_positions = np.flatnonzero(decoded != _NOTHING)
        output_positions = output_positions[
            (decoded[output_positions] != _SPACE)
            | (np.roll(decoded[output_positions], 1) != _SPACE)
        ]
        utf8 = np.frombuffer(
            decoded[output_positions].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(_find_character_starts(utf8), len(utf8))
        return from_flat_bytes(
            utf8, byte_offsets[np.searchsorted(output_positions, offsets[span_offsets])]
        )

    def _viterbi(
        self, candidates: np.ndarray, channel_costs: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each character's candidate on the lowest-cost path, vectorised across all lattice sections."""
        symbols = _to_symbols(candidates)
        is_allowed = np.isfinite(channel_costs)
        positions, contexts = _find_section_starts(
            symbols[:, 0], ~is_allowed[:, 1:].any(axis=1), sizes
        )
        path_costs = np.zeros(len(positions))
        is_section_end = np.zeros(len(candidates), bool)
        backpointers = []
        is_section_end[positions - 1] = True
        active = np.arange(len(positions))
        while len(active):
            parents, candidate_indices = np.nonzero(is_allowed[positions[active]])
            parents = active[parents]
            position = positions[parents]
            context = contexts[parents]
            candidate = candidates[position, candidate_indices]
            symbol = symbols[position, candidate_indices]
            ngram = context * _SYMBOLS + symbol
            is_deletion = candidate == _NOTHING
            path_cost = (
                path_costs[parents]
                + channel_costs[position, candidate_indices]
                + np.where(is_deletion, 0, self.costs[ngram])
            )
            context = np.where(
                is_deletion,
                context,
                np.where(symbol == _BOUNDARY, 0, ngram % _NUM_CONTEXTS),
            )
            best = _argmin_per_state(position * _NUM_CONTEXTS + context, path_cost)
            backpointers.append((position[best], candidate[best], parents[best]))
            positions = position[best] + 1
            contexts = context[best]
            path_costs = path_cost[best]
            active = np.flatnonzero(~is_section_end[position[best]])
        decoded = candidates[:, 0].copy()
        path_indices = np.empty(0, np.int64)
        for position, candidate, parents in reversed(backpointers):
            # All paths converge on one state at the end of a section, so backtracking starts there.
            path_indices = np.concatenate(
                [path_indices, np.flatnonzero(is_section_end[position])]
            )
            decoded[position[path_indices]] = candidate[path_indices]
            path_indices = parents[path_indices]
        return decoded


def count_ngrams(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Count the character 4-grams of every word. Null texts are ignored; all-zero counts give a uniform model.

    Counts are pre-aggregated per partition, and there are at most 32 ** 4 distinct 4-grams.
    """
    prepare_text_tasks(documents.sparkSession)
    partition_counts = documents.select(text_or_empty(text_col)).mapInArrow(
        _count_partition_ngrams, "gram int, count long"
    )
    totals = (
        partition_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return counts


def count_word_ngrams(words: pa.Array, frequencies: np.ndarray) -> np.ndarray:
    """Count the character 4-grams in `words`, weighting each word by its frequency."""
    characters, sizes = _spans_to_code_points(words)
    symbols = _to_symbols(characters)
    ngrams = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols != _BOUNDARY
        ngrams += (prev_symbols * in_word) * np.int32(_SYMBOLS**lag)
    return np.bincount(
        ngrams, np.repeat(frequencies.astype(float), sizes), _NUM_CONTEXTS * _SYMBOLS
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
    for texts in iter_chunks(batch.column(0) for batch in batches):
        words, frequencies = pc.value_counts(
            pc.ascii_split_whitespace(texts).flatten()
        ).flatten()
        counts += count_word_ngrams(words, frequencies.to_numpy())
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "gram": observed_ngrams.astype(np.int32),
            "count": counts[observed_ngrams].astype(np.int64),
        }
    )


def _find_spaces_between_single_chars(
    is_space: np.ndarray, in_word: np.ndarray
) -> np.ndarray:
    """Return positions in short whitespace runs between isolated characters, allowing punctuation after the first."""
    is_isolated = ~(is_space | np.roll(in_word, 1) | np.roll(in_word, -1))
    run_ends = np.flatnonzero(is_isolated & np.roll(is_space, 1))
    positions = []
    for width in range(1, _MAX_LETTER_SPACING + 1):
        prev_positions = run_ends - width - 1
        is_spacing = ~is_space[prev_positions] & (
            is_isolated[prev_positions] | is_isolated[prev_positions - 1]
        )
        positions += [run_ends[is_spacing] - lag for lag in range(1, width + 1)]
        run_ends = run_ends[is_space[prev_positions]]
    return np.concatenate(positions)


def _find_character_starts(utf8: np.ndarray) -> np.ndarray:
    return np.flatnonzero(utf8 & 0xC0 != 0x80)


def _spans_to_code_points(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each span and return the normalised code points and padded span lengths."""
    padded = pc.binary_join_element_wise(spans.cast(pa.string()), " ", "")
    return _fold_code_points(padded), pc.utf8_length(padded).to_numpy()


def _fold_code_points(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        to_flat_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return _build_folding_table().take(code_points, mode="clip")


def _build_lattices(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the characters to decode, the size of each lattice, and each span's offset into the lattices.

    Invisible characters are removed, and runs of the same non-digit character are capped at three. Each
    span that is still non-empty becomes one lattice, regardless of length. Every lattice ends in a space.
    """
    characters, sizes = _spans_to_code_points(spans)
    is_repeat = ~is_run_start(characters) & (_to_symbols(characters) != _DIGIT)
    keep_mask = (characters != _NOTHING) & ~(
        is_repeat & np.roll(is_repeat, 1) & np.roll(is_repeat, 2)
    )
    keep_mask[sizes_to_offsets(sizes)[1:] - 1] = False
    sizes = np.diff(sizes_to_offsets(keep_mask)[sizes_to_offsets(sizes)])
    lengths = sizes[sizes > 0]
    return (
        np.insert(characters[keep_mask], np.cumsum(lengths), _SPACE),
        lengths + 1,
        sizes_to_offsets(sizes > 0),
    )


def _find_section_starts(
    symbols: np.ndarray, is_unambiguous: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where all paths share the same context, and the context at each.

    A section starts at the beginning of each lattice and after three consecutive unambiguous characters.
    Sections can be decoded independently, since their lowest-cost paths concatenate to the global optimum.
    """
    is_start = np.logical_and.reduce(
        [np.roll(is_unambiguous, lag) for lag in range(1, _ORDER)]
    )
    is_start[sizes_to_offsets(sizes)[:-1]] = True
    starts = np.flatnonzero(is_start)
    contexts = np.zeros(len(starts), np.int64)
    in_word = np.ones(len(starts), bool)
    for lag in range(1, _ORDER):
        prev_symbols = symbols.take(starts - lag, mode="wrap")
        in_word &= prev_symbols != _BOUNDARY
        contexts += (prev_symbols * in_word) * np.int64(_SYMBOLS ** (lag - 1))
    return starts, contexts


def _get_literal_characters(characters: np.ndarray) -> np.ndarray:
    return np.where(_to_symbols(characters) == _BOUNDARY, _SPACE, characters)


def _is_ambiguous(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag lattices with multiple decodings. Those with no letters are numbers or punctuation, not obfuscation."""
    symbols = _to_symbols(characters)
    is_letter = (symbols != _BOUNDARY) & (symbols != _DIGIT)
    is_separator = symbols == _BOUNDARY
    resumes_word = ~is_separator & np.roll(is_separator, 1)
    resumes_word[offsets[:-1]] = resumes_word[offsets[:-1] + 1] = False
    is_leetspeak = (
        _build_lookalike_table()[:, 1].take(characters, mode="clip") != _NOTHING
    )
    has_alternatives = (
        is_leetspeak | resumes_word | (is_letter & ~is_run_start(characters))
    )
    return np.logical_or.reduceat(
        has_alternatives, offsets[:-1]
    ) & np.logical_or.reduceat(is_letter, offsets[:-1])


def _build_candidates(
    characters: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates per character (literal, two substitutions, deletion) and their channel costs.

    Candidates that do not apply have infinite cost.
    """
    is_separator = _to_symbols(characters) == _BOUNDARY
    offsets = sizes_to_offsets(sizes)
    candidates = _build_lookalike_table().take(characters, axis=0, mode="clip")
    candidates[:, 0] = _get_literal_characters(characters)
    channel_costs = np.where(
        candidates != _NOTHING, np.float32(_SUBSTITUTION_COST), np.float32(np.inf)
    )
    channel_costs[:, 0] = 0
    is_repeat = ~is_run_start(characters)
    channel_costs[is_repeat, -1] = _DOUBLING_COST
    channel_costs[is_separator, -1] = _SYMBOL_DELETION_COST
    is_inner_separator = (
        is_separator & ~np.roll(is_separator, 1) & ~np.roll(is_separator, -1)
    )
    channel_costs[is_inner_separator & (candidates[:, 1] != _NOTHING), 0] = (
        _LEETSPEAK_AS_BOUNDARY_COST
    )
    channel_costs[is_inner_separator & (characters == _SPACE), -1] = _SPLITTING_COST
    channel_costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)), -1] = (
        _STRETCHING_COST
    )
    spacing_positions = _find_letter_spacing(is_separator, offsets)
    channel_costs[spacing_positions, 0], channel_costs[spacing_positions, -1] = (
        _SPACING_AS_BOUNDARY_COST,
        0,
    )
    channel_costs[offsets[:-1], -1] = channel_costs[offsets[1:] - 1, -1] = np.inf
    return candidates, channel_costs


def _find_letter_spacing(is_separator: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of separators between isolated letters in the same lattice.

    A gap wider than an adjacent gap is treated as a word boundary and excluded.
    """
    letter_positions = np.flatnonzero(~is_separator)
    is_isolated = (
        is_separator[letter_positions - 1] & is_separator[letter_positions + 1]
    )
    is_gap = (
        is_isolated[:-1]
        & is_isolated[1:]
        & (np.diff(np.searchsorted(offsets, letter_positions, "right")) == 0)
    )
    widths = np.diff(letter_positions) - 1
    padded_widths = np.pad(
        np.where(is_gap, widths, len(is_separator)),
        1,
        constant_values=len(is_separator),
    )
    narrowest_gaps = np.flatnonzero(
        is_gap & (widths <= padded_widths[:-2]) & (widths <= padded_widths[2:])
    )
    gap_indices, offsets_in_gap = enumerate_groups(widths[narrowest_gaps])
    return letter_positions[narrowest_gaps[gap_indices]] + 1 + offsets_in_gap


def _argmin_per_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each state, breaking ties by first occurrence."""
    order = np.argsort(states, kind="stable")
    is_group_start = is_run_start(states[order])
    costs = costs[order]
    group_ids = np.cumsum(is_group_start) - 1
    min_indices = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_group_start))[group_ids]
    )
    return order[min_indices[is_run_start(group_ids[min_indices])]]


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    return _build_symbol_table().take(code_points, mode="clip")


@cache
def _build_symbol_table() -> np.ndarray:
    table = (
        _OTHER_LETTERS
        + np.arange(len(_build_folding_table())) % (_SYMBOLS - _OTHER_LETTERS)
    ).astype(np.uint8)
    table[:128] = _BOUNDARY
    table[list(string.ascii_lowercase.encode())] = np.arange(1, 27)
    table[list(string.digits.encode())] = _DIGIT
    return table


@cache
def _build_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase NFKC form.

    Invisible format characters map to `_NOTHING`, and non-ASCII punctuation and symbols to `_ANY_SIGN`.
    """

    def normalise(character: str) -> int:
        if unicodedata.category(character) == "Cf":
            return _NOTHING
        if not (character.isascii() or unicodedata.category(character)[0] in "LMN"):
            return _SPACE if character.isspace() else _ANY_SIGN
        return max(ord(unicodedata.normalize("NFKC", character).lower()[0]), _SPACE)

    return np.array([normalise(chr(code)) for code in range(0x20000)], np.uint32)


@cache
def _build_lookalike_table() -> np.ndarray:
    table = np.full((129, 4), _NOTHING, np.uint32)
    for leet_char, letters in LEETSPEAK.items():
        table[ord(leet_char), 1 : 1 + len(letters)] = list(letters.encode())
    return table
