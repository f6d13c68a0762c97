"""Spelling variants against comparing all pairs of words. All words are made up for the tests."""

import random
from collections import Counter

from cardflow.llm.spelling import _Reducer, document_words, spelling_variants


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain_variants(uses):
    n = {w: c for w, c in Counter(uses).items() if w is not None and len(w) >= 5 and c >= 3}
    letters = set("".join(n))
    near = {w: sorted(edits(w, letters) & set(n), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


def frame(spark, uses):
    return spark.createDataFrame([(w, 1, "x") for w in uses], "word string, n int, form string")


def test_variants_match_comparing_all_pairs(spark):
    dice = random.Random(4)
    uses = [None, "", "abc"] * 3
    for _ in range(150):
        word = "".join(dice.choice("abcdeé") for _ in range(dice.randint(4, 8)))
        for _ in range(dice.randint(1, 6)):
            uses += [word] * dice.choice((1, 3, 4, 9, 30))
            word = dice.choice(sorted(edits(word, "abcdeéÉ")))
    long_word = "".join(dice.choice("abcdefgh") for _ in range(100))
    uses += [long_word] * 9 + [long_word + "a"] * 4 + [long_word[:50] + "zz" + long_word[50:]] * 3 + [long_word * 40] * 3
    found = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(frame(spark, uses)).collect())
    assert found == plain_variants(uses)
    assert any(r[1] and r[1] != r[2] for r in found)


def test_reduced_forms_are_all_edits_once():
    import pyarrow as pa
    reducer = _Reducer(4)
    words = ["aabbcd", "éxyz", "q"]
    reducer._read(pa.array(words))
    symbols = ["".join(chr(96 + int(s)) for s in reducer.symbol[reducer.owner == i]) for i in range(3)]
    owner, forms = reducer.near(pa.array(words))

    def value(form):
        return sum((ord(c) - 96) * pow(0x9E3779B97F4A7C15, i, 1 << 64) for i, c in enumerate(form)) % (1 << 64)

    for i, form in enumerate(symbols):
        assert sorted(forms[owner == i].tolist()) == sorted(value(f) for f in edits(form, "abcd") | {form})


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Die KÄTZCHEN, it's 3x\nÀb"), (2, None), (2, "")], "doc_id long, text string")
    assert [tuple(r) for r in document_words(docs).collect()] == [
        (1, "die"), (1, "kÄtzchen"), (1, "it"), (1, "s"), (1, "x"), (1, "Àb")]
    assert spelling_variants(document_words(docs)).collect() == []
