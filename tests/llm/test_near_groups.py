"""Near copies in large groups around the threshold, against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from impcast.llm import ngram_join


def _texts(edits: tuple[int, int]) -> list[str]:
    """Made-up texts: 150 near copies of one text, each with some words of its own, and 40 pairs that share little else."""
    draw = random.Random(sum(edits))
    base = [f"w{draw.randrange(5000)}" for _ in range(300)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(300), draw.randint(*edits)):
            words[at] = f"own{i}x{at}"
        texts.append(" ".join(words))
    for i in range(40):
        words = [f"p{i}y{j}" for j in range(100)]
        texts += [" ".join(words), " ".join([*words[: draw.randint(70, 98)], f"end{i}"])]
    return texts


@pytest.mark.parametrize("edits", [(0, 12), (5, 9), (8, 14)])
def test_groups_near_the_threshold(spark, edits):
    texts, n = _texts(edits), 5
    sets = [{tuple(w[i : i + n]) for i in range(len(w) - n + 1)} for w in map(str.split, texts)]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs, n, 80).collect()}
    assert found == {i: find(i) for i in range(len(sets))}
    # Neither one group nor none: the cases lie on both sides of the threshold.
    assert 1 < len(set(found.values())) < len(sets)
