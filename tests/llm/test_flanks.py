"""Test batched flank alignment against a full edit distance matrix for each pair."""

import random
from itertools import product

import numpy as np
import pytest

from cohortcast.llm.flanks import find_matching_endpoints, find_best_extensions


def edit_distance_matrix(a, b):
    dist = np.add.outer(range(len(a) + 1), range(len(b) + 1))
    for (i, x), (j, y) in product(enumerate(a), enumerate(b)):
        dist[i + 1, j + 1] = min(
            dist[i, j + 1] + 1, dist[i + 1, j] + 1, dist[i, j] + (x != y)
        )
    return dist


def generate_edited_pairs():
    # The words and their edits are synthetic.
    rng = random.Random(0)
    for length, vocab_size, edit_rate in product(
        (0, 1, 30, 70), (2, 5, 1000), (0, 0.05, 0.2, 1)
    ):
        a = rng.choices(range(vocab_size), k=length)
        b = []
        for word in a:
            new_word = rng.randrange(vocab_size)
            b += (
                rng.choice([[], [new_word], [new_word, word]])
                if rng.random() < edit_rate
                else [word]
            )
        yield a, b


def pack_flank_pairs(pairs):
    words, flanks = [], []
    for a, b in pairs:
        flanks.append((len(words), len(words) + len(a), len(a), len(b)))
        words += a + b
    return np.array(words, np.uint32), np.transpose(flanks)


@pytest.mark.parametrize(("reach", "max_edits"), [(60, 12), (40, 0), (125, 25)])
def test_matching_endpoints_agree_with_edit_distance_matrix(reach, max_edits):
    pairs, longest = list(generate_edited_pairs()), {}
    for n, (a, b) in enumerate(pairs):
        for (i, j), n_edits in np.ndenumerate(
            edit_distance_matrix(a[:reach], b[:reach])
        ):
            if n_edits <= max_edits and (
                i == j == 0 or i and j and a[i - 1] == b[j - 1]
            ):
                longest[n, j - i, n_edits] = [n, i, j, n_edits]
    endpoints = find_matching_endpoints(*pack_flank_pairs(pairs), reach, max_edits)
    assert endpoints.T.tolist() == [longest[key] for key in sorted(longest)]


def test_extensions_stay_within_flanks_and_report_edit_distance():
    pairs = list(generate_edited_pairs())
    extensions = find_best_extensions(*pack_flank_pairs(pairs), 0.8)
    assert extensions[2].max() > 1
    for (a, b), (i, j, n_edits) in zip(pairs, extensions.T, strict=True):
        assert edit_distance_matrix(a, b)[i, j] == n_edits <= min(i, j) / 5
        assert i == len(a) or j == len(b) or a[i] != b[j]
