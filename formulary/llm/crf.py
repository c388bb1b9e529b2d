"""A linear-chain conditional random field (CRF) that labels words using character-level features."""

import math
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from formulary.llm.arrays import (
    ODD_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from formulary.llm.blocks import flatten_texts, hash_spans, word_bounds

FEATURE_BITS = 18
MAX_NGRAM = 3
MAX_AFFIX = 4
MIN_LEXICON_COUNT = 3
LEARNING_RATE = 0.1
_SPACE = 0x20
_NO_FEATURE = 0


class Words(NamedTuple):
    """Dictionary-encoded words that contain a letter. Spellings keep only lowercased letters and combining marks."""

    spelling_of: np.ndarray
    """Spelling id of each word."""
    bounds: np.ndarray
    """Start and end byte offsets of each word within its text."""
    offsets: np.ndarray
    """Word offset of each text."""
    characters: np.ndarray
    """Code points of all spellings, with a space before and after each."""

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenise on ASCII whitespace and dictionary-encode, so features are computed once per distinct word."""
        data, text_offsets = flatten_texts(texts)
        starts, ends, offsets = word_bounds(data, text_offsets)
        encoded = pa.array(hash_spans(data, starts, ends)).dictionary_encode()
        spelling_ids = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[spelling_ids] = np.arange(len(starts))

        lengths = ends[representatives] - starts[representatives] + 1
        vocab_bytes = data.take(
            concat_ranges(starts[representatives], lengths), mode="clip"
        )
        vocab_bytes[np.cumsum(lengths) - 1] = _SPACE
        vocab_text = f" {vocab_bytes.tobytes().decode(errors='replace')}".lower()
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
        categories = np.zeros(code_points.max() + 1, "S1")
        for code_point in np.flatnonzero(np.bincount(code_points)):
            categories[code_point] = unicodedata.category(chr(code_point))[0]
        spaces = np.flatnonzero(code_points == _SPACE)
        has_letter = np.logical_or.reduceat((categories == b"L")[code_points], spaces)
        characters = code_points[
            np.isin(categories, [b"L", b"M"])[code_points] | (code_points == _SPACE)
        ]

        valid_indices = np.flatnonzero(has_letter[spelling_ids])
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        bounds = np.stack(
            [(starts - text_starts)[valid_indices], (ends - text_starts)[valid_indices]]
        ).T
        return cls(
            spelling_ids[valid_indices],
            bounds,
            np.searchsorted(valid_indices, offsets),
            characters,
        )

    @property
    def spaces(self) -> np.ndarray:
        """Offsets of the spellings in ``characters``, each pointing at the leading space."""
        return np.flatnonzero(self.characters == _SPACE)

    def spelling_hashes(self) -> np.ndarray:
        """Return the hash of each spelling."""
        byte_offsets = self.spaces * self.characters.itemsize
        return hash_spans(
            self.characters.view(np.uint8), byte_offsets[:-1], byte_offsets[1:]
        )


@dataclass
class WordLabeller:
    """CRF model with per-label weights for hashed features, transition weights and a lexicon of frequent words."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_labels: np.ndarray

    @classmethod
    def fitted(
        cls, words: Words, labels: np.ndarray, sequences: Iterable[np.ndarray]
    ) -> Self:
        """Maximise the conditional likelihood with AdaGrad, taking one step per sequence of word indices."""
        n_labels = labels.max() + 1
        hashes, inverse = np.unique(words.spelling_hashes(), return_inverse=True)
        label_counts = np.zeros((len(hashes), n_labels), np.float32)
        np.add.at(label_counts, (inverse[words.spelling_of], labels), 1)
        in_lexicon = label_counts.sum(axis=1) >= MIN_LEXICON_COUNT
        model = cls(
            np.zeros((1 << FEATURE_BITS, n_labels), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
            hashes[in_lexicon],
            (label_counts[in_lexicon] / label_counts.sum(axis=0)).argmax(axis=1),
        )

        features = model._features(words)
        spaces = words.spaces
        weight_accumulator = np.ones_like(model.weights)
        transition_accumulator = np.ones_like(model.transitions)
        for sequence in sequences:
            spelling_ids = words.spelling_of[sequence]
            lengths = spaces[spelling_ids + 1] - spaces[spelling_ids]
            sequence_features = features[
                :, concat_ranges(spaces[spelling_ids], lengths)
            ]
            feature_ids, weight_grad, transition_grad = model._gradients(
                sequence_features, lengths, labels[sequence]
            )
            weight_accumulator[feature_ids] += weight_grad**2
            transition_accumulator += transition_grad**2
            model.weights[feature_ids] += (
                LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator[feature_ids])
            )
            model.transitions += (
                LEARNING_RATE * transition_grad / np.sqrt(transition_accumulator)
            )
            model.weights[_NO_FEATURE] = 0
        return model

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole text."""
        potentials = self._potentials(self._features(words), words.spaces)
        return forward_backward(
            potentials.take(words.spelling_of, axis=0),
            np.exp(self.transitions),
            words.offsets,
        )[0]

    def _features(self, words: Words) -> np.ndarray:
        """Extract the hashed features starting at each character, one row per template (n-gram, affix, lexicon)."""
        characters = words.characters
        spaces = words.spaces[:-1]
        features = np.full((MAX_AFFIX + 2, len(characters)), _NO_FEATURE, np.int32)
        is_space = characters == _SPACE
        hashes = np.zeros(len(characters), np.uint64)
        in_word = np.ones(len(characters), bool)
        for step in range(MAX_AFFIX + 1):
            hashes += np.roll(characters, -step)
            hashes *= ODD_MULTIPLIER
            ends_at_space = np.roll(is_space, -step)
            # An affix is an n-gram that includes the word's leading or trailing space.
            is_feature = (
                in_word if step < MAX_NGRAM else in_word & (is_space | ends_at_space)
            )
            features[step] = (hashes >> 64 - FEATURE_BITS) * is_feature
            in_word = in_word & ~ends_at_space if step else in_word

        spelling_hashes = words.spelling_hashes()
        positions = np.searchsorted(self.lexicon, spelling_hashes)
        matches = np.flatnonzero(
            np.append(self.lexicon, np.uint64(0))[positions] == spelling_hashes
        )
        features[-1, spaces[matches]] = spelling_hashes[matches] >> 64 - FEATURE_BITS
        features[-1, spaces[matches] + 1] = (
            mix64(self.lexicon_labels[positions[matches]] + 1) >> 64 - FEATURE_BITS
        )
        return features[:, :-1]

    def _potentials(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each word's unary potentials: exponentiated label scores, scaled to a maximum of 1."""
        scores = np.zeros((features.shape[1], self.weights.shape[1]), np.float32)
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        scores = np.add.reduceat(scores, offsets[:-1])
        return np.exp(scores - scores.max(axis=1, keepdims=True))

    def _gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sequence's feature ids and its weight and transition gradients (observed minus expected counts)."""
        potentials = self._potentials(features, lengths_to_offsets(lengths))
        transitions = np.exp(self.transitions)
        marginals, forward, backward = forward_backward(
            potentials, transitions, np.array([0, len(labels)])
        )
        observed = np.eye(len(transitions), dtype=np.float32)[labels]
        left = (forward * potentials)[:-1]
        right = (backward * potentials)[1:]
        expected_pairs = transitions * (
            (left / np.sum(left @ transitions * right, axis=1, keepdims=True)).T @ right
        )

        feature_ids, inverse = np.unique(features.ravel(), return_inverse=True)
        word_indices = np.tile(
            np.repeat(np.arange(len(labels)), lengths), len(features)
        )
        weight_grad = np.column_stack(
            [
                np.bincount(inverse, errors[word_indices])
                for errors in (observed - marginals).T
            ]
        )
        return feature_ids, weight_grad, observed[:-1].T @ observed[1:] - expected_pairs


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the label marginals and incoming forward and backward messages for concatenated sequences."""
    forward = _forward_messages(potentials, transitions, offsets)
    backward = _forward_messages(
        potentials[::-1], transitions.T, len(potentials) - offsets
    )[::-1]
    joint = forward * potentials * backward
    return (
        joint / (joint @ np.ones((len(transitions), 1), joint.dtype)),
        forward,
        backward,
    )


def _forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, sequence_starts: np.ndarray
) -> np.ndarray:
    """Run the forward recursion, vectorised across chunks of words.

    Each chunk depends on the previous chunk's last message, so the pass repeats until those messages
    converge. The influence of earlier words decays quickly, so two passes usually suffice for any text length.
    """
    n_words, n_labels = potentials.shape
    n_steps = min(math.isqrt(n_words) + 1, 250)
    n_chunks = n_words // n_steps + 1
    padded = np.ones((n_chunks * n_steps, n_labels), potentials.dtype)
    padded[:n_words] = potentials
    step_potentials = np.ascontiguousarray(
        padded.reshape(n_chunks, n_steps, n_labels).transpose(1, 2, 0)
    )
    resets = np.zeros(len(padded), bool)
    resets[sequence_starts] = True
    resets = [np.flatnonzero(mask) for mask in resets.reshape(n_chunks, n_steps).T]

    messages = np.empty_like(step_potentials)
    incoming = np.full(step_potentials.shape[1:], 1 / n_labels, potentials.dtype)
    for _ in range(n_chunks):
        message = incoming.copy()
        for step in range(n_steps):
            message[:, resets[step]] = 1 / n_labels
            messages[step] = message
            message = transitions.T @ (message * step_potentials[step])
            message /= message.sum(axis=0)
        if np.allclose(message[:, :-1], incoming[:, 1:], rtol=1e-6, atol=0):
            break
        incoming[:, 1:] = message[:, :-1]
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]
