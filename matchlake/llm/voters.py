"""Noisy labelling functions (voters) for toxicity, based on lexicons and regular expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.arrays import Words

# Abusive English terms by category. A trailing * is a wildcard that matches any suffix.
LEXICONS = {
    "name_calling": "bastard* clown cretin* fool idiot* imbecil* jerk loser* moron* scum*".split(),
    "belittling": "brainless dumb ignorant incompetent pathetic stupid* useless worthless".split(),
    "revulsion": "disgust* filth* garbage repulsive revolting trash vermin vile".split(),
    "profanity": "asshole* bitch* bullshit* crap damn dickhead* fuck* piss* shit* wanker*".split(),
    "violence": "behead* exterminate kill lynch* murder* slaughter stab strangle*".split(),
}

# RE2 patterns for phrases associated with abuse.
PATTERNS = {
    "personal_attack": r"(?i)\byou('re| are) (such an?|nothing but|a (total|complete|waste))\b",
    "dismissal": r"(?i)\b(shut up|get lost|go to hell|drop dead|no(body| one) (likes|wants) you)\b",
    "threat": r"(?i)\b((will|'ll|gonna) (kill|hurt|beat|destroy) you|kill yourself)\b",
    "masked_word": r"(?i)\b(f[*#@]+c?k|sh[*1!]t|b[*1!]tch|a[$*]{2}|[i1]d[i1]0t|stup[1!]d|m0r[o0]n)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!",
}

STEM_LENGTHS = range(3, 9)

# Minimum strength for a voter to fire: about one match in 70 words, two in 280, or 12 in 10,000.
FIRING_THRESHOLD = 0.12


@dataclass(frozen=True)
class Voters:
    """A set of labelling functions, one per lexicon or pattern.

    A lexicon term is a lowercase word, or a stem of three to eight letters followed by ``*``.
    ``more_terms`` are counted like lexicon terms but do not contribute to votes.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    more_terms: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @cached_property
    def terms(self) -> list[str]:
        return sorted(set(self.more_terms).union(*self.lexicons.values()))

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-voter matrix with 1 where the voter fires and 0 otherwise."""
        return (self.strengths(texts)[0] >= FIRING_THRESHOLD).astype(np.int64)

    def strengths(self, texts: pa.Array) -> tuple[np.ndarray, "Sparse"]:
        """Return each text's match counts per voter and per term, divided by sqrt(word count).

        With this normalization, both short and long abusive texts score high, while an isolated
        match in a long text does not.
        """
        words = Words.of_letters(texts)
        scale = 1 / np.sqrt(np.maximum(words.counts, 1))
        vocab = pa.array(self.terms, words.distinct.type)
        matches = (pc.index_in(form, vocab) for form in expand_to_terms(words.distinct))
        term_lookup = np.stack([match.fill_null(-1) for match in matches])
        match_indices = np.flatnonzero((term_lookup >= 0).any(axis=0)[words.codes])
        text_indices = words.owners[match_indices]
        term_ids = term_lookup[:, words.codes[match_indices]]

        counts = [
            np.bincount(text_indices, is_member[term_ids].any(axis=0), len(texts))
            for is_member in self._membership
        ]
        counts += [
            pc.count_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        rows = np.broadcast_to(text_indices, term_ids.shape)[term_ids >= 0]
        flat_indices, term_counts = np.unique(
            rows * len(vocab) + term_ids[term_ids >= 0], return_counts=True
        )
        rows, columns = np.divmod(flat_indices, max(len(vocab), 1))
        return np.stack(counts, axis=1) * scale[:, None], Sparse(
            rows, columns, term_counts * scale[rows]
        )

    @cached_property
    def _membership(self) -> list[np.ndarray]:
        """A boolean mask over ``terms`` per lexicon, with a trailing False for -1 (no match)."""
        return [
            np.append(np.isin(self.terms, list(lexicon)), False)
            for lexicon in self.lexicons.values()
        ]


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def expand_to_terms(words: pa.Array) -> list[pa.Array]:
    """Return ``words``, then their wildcard stems of each length (null if a word is too short)."""
    wildcard, separator = (pa.scalar(text, words.type) for text in ("*", ""))
    lengths = pc.utf8_length(words)

    def build_stems(length: int) -> pa.Array:
        eligible = pc.if_else(pc.greater_equal(lengths, length), words, None)
        return pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(eligible, 0, length), wildcard, separator
        )

    return [words, *map(build_stems, STEM_LENGTHS)]
