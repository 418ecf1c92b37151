"""Spelling variants against a comparison of all words. All words are made up."""

import random
from collections import Counter

import pytest

from starloom.llm.spelling import near_words, spelling_variants, word_counts, words_of


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = "abllé×"
    known = ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(60)]
    texts = [None, "", " 12 \n"]
    for _ in range(300):
        word = rng.choice(known[: rng.randint(1, 60)])
        at = rng.randrange(len(word))
        variant = word[:at] + rng.choice(("", word[at], rng.choice(letters), word[at] + rng.choice(letters))) + word[at + 1 :]
        texts.append(f"{word.upper() if word.isascii() else word}, {word}1{variant} {rng.choice(known)}")
    # A way of four forms, each twice as frequent as the one before.
    return texts + [w for i, w in enumerate(("qqaba", "qqabal", "qqabél", "qqabélb", "qaqabélb")) for _ in range(3 << i)]


def test_variants_match_all_pairs(spark, texts):
    counts = Counter(w for t in texts for w in words_of(t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    want, forms = {}, {}
    for w, n in counts.items():
        near = sorted((-counts[v], v.encode(), v) for v in counts if one_edit(w, v))
        forms[w] = near[0][2] if near and -near[0][0] >= 2 * n else None
        want[w] = (n, len(near), counts.get(forms[w]))
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    got = {r.word: r for r in spelling_variants(word_counts(docs)).collect()}
    assert {w: (r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    assert {w: r.form for w, r in got.items()} == forms and any(forms.values())
    for w, r in got.items():
        while forms[w]:
            w = forms[w]
        assert r.root == w
    assert any(forms[r.form] for r in got.values() if r.form)


def test_only_a_to_z_change_case():
    assert words_of("ÀB-Çé×İx ß") == ["Àb", "Çé×", "x", "ß"]


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 20_000
    rows = spark.createDataFrame([(0, long), (1, long + "a"), (2, long[1:]), (3, "b" + long[1:])], "id long, word string")
    assert {tuple(r) for r in near_words(rows).collect()} == {(0, 1), (1, 0), (0, 2), (2, 0), (0, 3), (3, 0), (2, 3), (3, 2)}
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(word_counts(docs)).count() == 0
