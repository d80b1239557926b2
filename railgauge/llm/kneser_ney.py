"""Two Kneser-Ney bigram models, toxic and ordinary, that share the counts of rare n-grams.

Each class has an interpolated model: discounted bigram counts back off to discounted continuation
counts (the number of distinct words preceding a word), which back off to the continuation counts
pooled over both classes.

Fitted independently, the models would differ by chance on rare words and by topic on common ones,
and that noise would mask the few discriminative words. So counts are pooled, discounted once and
then allocated to the classes. An n-gram uses its observed class split only if its counts show it is
several times more likely in one class. Otherwise a bigram falls back to the split of its words, a
word to that of its stem, and a stem to the background split, which favors neither class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Word ids: the start/end-of-text marker, out-of-vocabulary words, and the first vocabulary entry.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2
# Bigram id = first word id * PAIR_BASE + second word id.
PAIR_BASE = 1 << 24


@dataclass(frozen=True)
class WordCounts:
    """Occurrence and continuation counts, with the toxic portion of each, indexed by word id.

    Each bigram adds one to the continuation count of its second word, split between the classes in
    proportion to its occurrences. Words with the same stem share an id in `family`.
    """

    total: np.ndarray
    toxic: np.ndarray
    continuations: np.ndarray
    toxic_continuations: np.ndarray
    family: np.ndarray


@dataclass(frozen=True)
class PairCounts:
    """Bigram occurrences and per-class counts of distinct preceding words, sorted by `pair` id."""

    pair: np.ndarray
    total: np.ndarray
    toxic: np.ndarray
    toxic_contexts: np.ndarray
    ordinary_contexts: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """The absolute `discount` and the thresholds for treating an n-gram as class-specific.

    Its odds must differ from the expected odds by more than a factor of `min_odds_ratio`, with a
    likelihood-ratio statistic of at least `min_evidence`. The statistic counts distinct contexts,
    so duplicates add no evidence.
    """

    discount: float = 0.75
    min_odds_ratio: float = 4.0
    min_evidence: float = 8.0

    def toxic_share(
        self, observed: np.ndarray, expected: np.ndarray | float, contexts: np.ndarray
    ) -> np.ndarray:
        """Return `observed` shrunk toward `expected` where significant, otherwise `expected`."""
        margin = np.log(self.min_odds_ratio)
        null_share = np.clip(
            observed,
            *(sigmoid(_logit(expected) + shift) for shift in (-margin, margin)),
        )
        divergence = _kl_divergence_term(observed, null_share) + _kl_divergence_term(
            1 - observed, 1 - null_share
        )
        smoothed = (observed * contexts + expected) / (contexts + 1)
        return np.where(
            2 * contexts * divergence >= self.min_evidence, smoothed, expected
        )


@dataclass(frozen=True)
class BigramModel:
    """P(w | v) is the `direct` term of bigram (v, w), if present, plus `backoff[v] * lower[w]`."""

    direct: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray


@dataclass(frozen=True)
class LikelihoodRatio:
    """Lookup tables for log P(w | v, toxic) - log P(w | v, ordinary), and the prior log odds."""

    pairs: np.ndarray
    of_pair: np.ndarray
    of_context: np.ndarray
    of_word: np.ndarray
    prior: float

    @classmethod
    def estimate(
        cls, words: WordCounts, pairs: PairCounts, smoothing: Smoothing
    ) -> LikelihoodRatio:
        toxic, ordinary = fit_class_models(words, pairs, smoothing)
        first, second = np.divmod(pairs.pair, PAIR_BASE)
        pair_probs = [
            m.direct + m.backoff[first] * m.lower[second] for m in (toxic, ordinary)
        ]
        n_toxic_docs = words.toxic[BOUNDARY]
        n_ordinary_docs = words.total[BOUNDARY] - n_toxic_docs
        prior_odds = (
            (n_toxic_docs + 1) / (n_ordinary_docs + 2) if n_ordinary_docs else 0.5
        )
        return cls(
            pairs.pair,
            np.log(pair_probs[0] / pair_probs[1]),
            np.log(toxic.backoff / ordinary.backoff),
            np.log(toxic.lower / ordinary.lower),
            float(np.log(prior_odds)),
        )

    def of_words(self, word_mask: np.ndarray) -> LikelihoodRatio:
        """Filter the tables to `word_mask` and reindex. The mask must cover all stored bigrams."""
        first, second = (np.cumsum(word_mask) - 1)[
            np.array(np.divmod(self.pairs, PAIR_BASE))
        ]
        tables = self.of_pair, self.of_context[word_mask], self.of_word[word_mask]
        return LikelihoodRatio(first * PAIR_BASE + second, *tables, self.prior)


def estimate_word_shares(
    words: WordCounts, smoothing: Smoothing
) -> tuple[float, np.ndarray]:
    """Return the background and per-word toxic shares, which are identical for neutral words."""
    background = (words.toxic_continuations.sum() + 0.5) / (
        words.continuations.sum() + 1
    )
    word_share = background
    for group_ids in (words.family, np.arange(len(words.total))):
        toxic_contexts = np.bincount(group_ids, words.toxic_continuations)[group_ids]
        contexts = np.bincount(group_ids, words.continuations)[group_ids]
        observed = toxic_contexts / np.maximum(contexts, 1)
        word_share = smoothing.toxic_share(observed, word_share, contexts)
    return background, word_share


def estimate_pair_shares(
    pairs: PairCounts, background: float, word_share: np.ndarray, smoothing: Smoothing
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's toxic share as predicted from its words, and its final share.

    The two are identical unless the bigram has significant evidence of its own.
    """
    first, second = np.divmod(pairs.pair, PAIR_BASE)
    expected = sigmoid(
        _logit(word_share[first]) + _logit(word_share[second]) - _logit(background)
    )
    observed = pairs.toxic / pairs.total
    contexts = np.where(
        observed > expected, pairs.toxic_contexts, pairs.ordinary_contexts
    )
    return expected, smoothing.toxic_share(observed, expected, contexts)


def fit_class_models(
    words: WordCounts, pairs: PairCounts, smoothing: Smoothing
) -> tuple[BigramModel, BigramModel]:
    """Fit the toxic and ordinary models. The mass of bigrams not in `pairs` goes to backoff."""
    vocab_size = len(words.total)
    discount = smoothing.discount
    first, second = np.divmod(pairs.pair, PAIR_BASE)

    background, word_share = estimate_word_shares(words, smoothing)
    _, pair_share = estimate_pair_shares(pairs, background, word_share, smoothing)

    pooled_probs = (words.continuations + 1) / (words.continuations.sum() + vocab_size)
    word_mass = np.maximum(words.continuations - discount, 0)
    reserved_mass = words.continuations.sum() - word_mass.sum() + discount
    pair_mass = pairs.total - discount
    backoff_mass = np.maximum(
        words.total - np.bincount(first, pair_mass, vocab_size), discount
    )

    def build_model(
        class_weight: float, word_weights: np.ndarray, pair_weights: np.ndarray
    ) -> BigramModel:
        lower_order = (
            word_mass * word_weights + reserved_mass * class_weight * pooled_probs
        )
        lower_order /= lower_order.sum()
        direct = pair_mass * pair_weights
        backoff = backoff_mass * word_weights
        context_mass = np.bincount(first, direct, vocab_size) + backoff
        return BigramModel(
            direct / context_mass[first], backoff / context_mass, lower_order
        )

    toxic = build_model(background, word_share, pair_share)
    return toxic, build_model(1 - background, 1 - word_share, 1 - pair_share)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _logit(p: np.ndarray | float) -> np.ndarray:
    return np.log(p) - np.log1p(-p)


def _kl_divergence_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    return p * (np.log(np.maximum(p, tiny)) - np.log(np.maximum(q, tiny)))
