"""SimHash groups against all pairs, and repeated passages against planted ones."""

from __future__ import annotations

import random

import numpy as np

from sitelens.llm import components, passages, simhash
from sitelens.llm.components import connected_components
from sitelens.llm.words import hash_words


def test_fingerprint_of_odd_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n ") == 0
    # fewer words than a shingle: the fingerprint is the hash of the whole sequence
    assert simhash.fingerprint("One  TWO\tthree") == simhash._hash(b"one two three")
    assert simhash.fingerprint("É x") != simhash.fingerprint("é x")


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    prints = []
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):  # a walk, so that groups are chains
            prints.append(bits)
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                bits ^= 1 << bit
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(prints)]
    group = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j in range(i):
            if (x ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = simhash.similar_groups(spark.createDataFrame(rows, "id long, bits long"))
    assert {r.id: r.component for r in got.collect()} == dict(enumerate(group))


def _plans_of(monkeypatch, module, name):
    """The plans of all tables handed to a function from now on."""
    plans, called = [], getattr(module, name)

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return called(df)

    monkeypatch.setattr(module, name, noted)
    return plans


def test_keys_of_fingerprints_are_not_broadcast(spark, monkeypatch):
    plans = _plans_of(monkeypatch, simhash, "connected_components")
    simhash.similar_groups(spark.range(50).selectExpr("id", "xxhash64(id) as bits"))
    assert len(plans) == 2 and not any("BroadcastHashJoin" in plan for plan in plans)


def test_one_of_each_group_stays(documents, prose):
    a = prose(300, 1)
    docs = documents([(5, a), (3, a), (9, a.replace(" ", "\n", 3)), (4, prose(300, 2)), (7, None), (8, ""), (None, "x")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 3, 4, 7]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert connected_components(chain.limit(0)).count() == 0


def test_nodes_of_a_graph_are_not_broadcast(spark, monkeypatch):
    plans = _plans_of(monkeypatch, components, "stored")
    connected_components(spark.range(20).selectExpr("id as a", "id + 1 as b"))
    assert len(plans) > 1 and not any("BroadcastHashJoin" in plan for plan in plans)


def test_planted_passages_are_found_and_clean_documents_are_not(documents, prose):
    passage, shorter = prose(60, 100), prose(40, 101)
    edited = passage.split()
    edited[30] = "changed"
    texts = [(i, f"{prose(80, i)} {passage} {prose(70, 50 + i)}") for i in range(4)]
    texts += [(10, f"é {prose(90, 10)} {' '.join(edited)}"), (11, f"{shorter} {prose(90, 11)}"), (12, f"{prose(90, 12)} {shorter}")]
    docs = documents([*texts, (13, None), (14, ""), (None, passage), (15, "again " * 300)])
    found = passages.repeated_passages(docs).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2, 3, 10]
    for r in found:
        part = dict(texts)[r.doc_id][r.start : r.end]
        assert r.first_id == 0 and part.startswith(" ".join(edited[:30])) and part.endswith(" ".join(edited[31:]))
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passage_is_whole_if_its_opening_also_stands_earlier(prose):
    passage = prose(55, 100)
    opening = " ".join(passage.split()[:10])
    edited = passage.split()
    edited[30] = "changed"
    other = hash_words([f"{prose(20, 1)} {opening} {prose(30, 2)} {passage} {prose(20, 3)}".encode()]).hash
    for copy in (passage, " ".join(edited)):
        own = hash_words([f"{prose(40, 4)} {copy} {prose(40, 5)}".encode()]).hash
        assert passages.shared_passages(own, other) == [(40, 95, 60, 115)]


def test_short_passages_with_a_changed_word_share_a_key(prose):
    met = 0
    for i in range(300):
        words = prose(50 + i % 11, i).split()
        edited = [*words]
        edited[len(words) // 2] = "changed"
        texts = (f"{prose(60, 1000 + i)} {' '.join(words)} {prose(60, 2000 + i)}", f"{prose(60, 3000 + i)} {' '.join(edited)} {prose(60, 4000 + i)}")
        words = hash_words([text.encode() for text in texts])
        text, key, *_ = passages.window_keys(words.text, words.hash)
        met += bool(np.isin(key[text == 0], key[text == 1]).any())
    assert met >= 0.98 * 300


def test_near_copies_are_found_though_the_first_document_has_only_a_part(documents, prose):
    texts = []
    for i in range(0, 300, 10):
        words = prose(54, i).split()
        edited = [*words]
        edited[27] = "changed"
        parts = (words[3:51], words, edited)  # the first holds too little for a passage
        texts += [(i + k, f"{prose(60, 1000 + i + k)} {' '.join(part)} {prose(60, 2000 + i + k)}") for k, part in enumerate(parts)]
    shared = prose(48, 5000)  # many documents have this in common, and two of them more
    longer = f"{shared} {prose(6, 5001)}".split()
    for i in range(1000, 1040):
        texts.append((i, f"{prose(60, 6000 + i)} {' '.join(longer) if i in (1020, 1030) else shared} {prose(60, 7000 + i)}"))
        longer[27] = "changed" if i == 1020 else longer[27]
    found = {r.doc_id for r in passages.repeated_passages(documents(texts)).collect()}
    assert found == {i + k for i in range(0, 300, 10) for k in (1, 2)} | {1020, 1030}


def test_stretches_with_one_changed_missing_or_added_word_share_a_key(prose):
    words = prose(50, 1).split()
    for at in range(50):
        for edit in (["changed"], [], ["added", words[at]]):
            copies = ([*words[:at], *edit, *words[at + 1 :]], words)
            # a missing word leaves 49, so both go on with the same word
            keys = [passages.stretch_keys(hash_words([" ".join([*copy, "end"]).encode()]).hash, np.arange(6)) for copy in copies]
            assert np.isin(*keys).any(), (at, edit)


def test_windows_equal_those_of_a_plain_search():
    rng = np.random.default_rng(3)
    hashes = rng.integers(1, 12, 300).astype(np.uint64) << np.uint64(40)  # many ties
    bars = rng.random(300) < 0.03
    expected = []
    for place in np.flatnonzero(~bars):
        first = last = place
        while first > 0 and not bars[first - 1] and hashes[first - 1] > hashes[place]:
            first -= 1
        while last < 299 and not bars[last + 1] and hashes[last + 1] >= hashes[place]:
            last += 1
        if last - first + 1 >= 7:
            expected.append((place, first, last))
    assert expected and list(zip(*passages.compact_windows(hashes, 7, bars))) == expected
