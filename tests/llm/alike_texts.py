"""Synthetic near-duplicate texts and a brute-force pairwise reference for clustering them."""

import random
from fractions import Fraction
from itertools import combinations

from tests.llm.corpus import make_random_words, reference_component_labels


def make_edited_copies():
    """Generate copies at varying edit distances, an edit chain, and texts with a shared prefix."""
    rng = random.Random(4)

    def apply_random_edits(words, n_edits):
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        return [
            (
                f"{word}{rng.random():.6f}".replace(".", "")
                if i in edit_positions
                else word
            )
            for i, word in enumerate(words)
        ]

    def make_passage(seed, n_words):
        return [
            word
            for random_word in make_random_words(seed, n_words // 2)
            for word in ("the", random_word)
        ]

    variants = [
        apply_random_edits(make_passage(0, 120), rng.randint(0, 5)) for _ in range(60)
    ]
    edit_chain = [make_passage(1, 120)]
    while len(edit_chain) < 25:
        edit_chain.append(apply_random_edits(edit_chain[-1], 2))
    shared_prefix_docs = [
        make_passage(2, 60) + make_passage(seed, rng.randint(2, 16))
        for seed in range(3, 40)
    ]
    texts = [" ".join(words) for words in variants + edit_chain + shared_prefix_docs]
    return rng.sample(texts, len(texts))


def reference_components(sets, threshold):
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and sets[b]
        and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    return reference_component_labels(range(len(sets)), edges)


def make_templated_texts(n_texts, own_words=lambda doc_id: 35):
    """Generate texts with a shared 200-word prefix followed by a unique suffix."""
    template = [
        word
        for random_word in make_random_words(20, 100)
        for word in ("the", random_word)
    ]

    def make_suffix(doc_id):
        return [
            "the" if i % 2 else f"own{doc_id}x{i}" for i in range(own_words(doc_id))
        ]

    return [" ".join(template + make_suffix(doc_id)) for doc_id in range(n_texts)]
