"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from petaspark.llm.spelling import choose_pivots, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(texts):
    runs = Counter(r for t in texts for r in re.findall("[a-zÀ-ÿ]+", (t or "").translate({65 + i: 97 + i for i in range(26)})))
    words = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    forms, rows = {}, []
    for word, n in words.items():
        near = [v for v in words if one_edit(word, v)]
        top = min(near, key=lambda v: (-words[v], v), default=None)
        if top and words[top] >= 10 * n:
            forms[word] = top
        rows.append((word, n, len(near)))
    out = []
    for word, n, n_near in rows:
        root = word
        while root in forms:
            root = forms[root]
        out.append((word, forms.get(word), root, n, n_near, words.get(forms.get(word))))
    return sorted(out)


def edits(word, letters, rng):
    """The word with one letter inserted, deleted or replaced."""
    place, letter = rng.randrange(len(word) + 1), rng.choice(letters)
    return rng.choice([word[:place] + letter + word[place:], word[:place] + word[place + 1:], word[:place] + letter + word[place + 1:]])


def test_same_groups_as_all_pairs(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("aabÉé") for _ in range(rng.randint(7, 11))) for _ in range(60)]
    words += [edits(w, "aabÉé", rng) for w in words for _ in range(4)] + [edits(edits(w, "ab", rng), "ab", rng) for w in words]
    words += ["aaaaaaa", "aaaaaaaa", "abababab", "babababa", "straßen", "strassen", "STRASSEN"]
    texts = [" ".join(rng.choices(words, k=50)) for _ in range(20)]
    texts += [" ".join([w] * n) for w, n in (("Governor", 2500), ("governer", 220), ("governerr", 20), ("guvernerr", 2), ("gouvernerr", 2))]
    texts += [None, "", "short w0rds", texts[0], texts[0], "longestword" * 10_000, "longestword" * 10_000]
    table = spark.createDataFrame([(t, "x", "y") for t in texts], "text string, word string, n string")
    got = sorted((tuple(r) for r in spelling_variants(table).collect()), key=str)
    assert got == sorted(plain_variants(texts), key=str)
    assert ("guvernerr", "governerr", "governor", 2, 2, 20) in got


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None,), ("few words",)], "text string")).count() == 0


def test_pivots_are_disjoint_and_rarest():
    assert choose_pivots([(0, 1), (1, 0), (5, 9)]) == {1, 5}
    assert choose_pivots([(0, 1), (1, 0), (2, 9)]) == {0, 2}
