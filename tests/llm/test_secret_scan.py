"""Secrets in texts; all keys and passwords here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from sitelens.llm import chain_tagger, secret_scan
from sitelens.llm.example_secrets import examples

PLAIN = (
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    (re.compile("[0-9a-f]+"), 0, 24),
)


def test_plain_spans_equal_a_direct_search(documents):
    rng = random.Random(1)
    pieces = ["password", "ToKen", "secret", "api_key", "APIKEY", "passwd", ":", "=", " ", "  ", "'", '"', "abc123", "f" * 23, "0a" * 12, "AKIA", "Q7" * 9, "é", "中", "\n", "\0", "K", "ſecret"]
    texts = [(i, "".join(rng.choices(pieces, k=rng.randint(1, 40)))) for i in range(400)] + [(400, None), (401, ""), (402, "token=" + "a1" * 200_000), (1, "x")]
    want = []
    for i, text in texts:
        found = [(m.start(), m.end(), kind) for kind, (p, group, least) in enumerate(PLAIN) for m in p.finditer(text or "") if len(m[group]) >= least]
        want.append((i, sorted(found, key=lambda s: (s[0], s[2]))))
    got = [(r.doc_id, [tuple(s) for s in r.spans if s.kind < 3]) for r in secret_scan.find(documents(texts)).collect()]
    assert sorted(got) == sorted(want)
    assert secret_scan.find(documents(texts).limit(0)).count() == 0


def test_new_forms_in_new_places_are_found():
    tagger, made = secret_scan.learn(examples(False)), examples(True)
    found = {}
    for span in secret_scan.learned_spans(secret_scan.Batch([x.text.encode() for x in made]), tagger):
        found.setdefault(span.text, []).append((span.begin, span.end))
    secrets = [i for i, x in enumerate(made) if x.end]
    assert sum(found.get(i) == [(made[i].begin, made[i].end)] for i in secrets) >= 0.5 * len(secrets)
    assert sum(i in found for i, x in enumerate(made) if not x.end) <= 0.1 * (len(made) - len(secrets))


def test_learned_spans_in_whole_texts(documents, prose):
    long = prose(30_000, 1)
    key = "ghp_a8Kd02LmZpQ7rT5vXw9YbN3cF6hJ1sG4eU0i"
    spans = {r.doc_id: r.spans for r in secret_scan.find(documents([(1, f"{long} é Authorization: Bearer {key} {long}"), (2, long), (3, key)])).collect()}
    start = len(long) + len(" é Authorization: Bearer ")
    assert [tuple(s) for s in spans[1]] == [(start, start + len(key), 3)]
    assert spans[2] == [] and [tuple(s) for s in spans[3]] == [(0, len(key), 3)]


def test_secrets_of_letters_alone_are_found_anywhere(documents, prose):
    texts = ["log in as admin with kRtmWqzLpa please", "postgres://app:kRtmWqzLpa@db.shop.test/shop"]
    rows = secret_scan.find(documents([(i, f"{prose(40, i)}.\n{text}\n{prose(40, i + 5)}") for i, text in enumerate(texts)])).collect()
    assert {r.doc_id: [s.end - s.begin for s in r.spans] for r in rows} == {0: [10], 1: [10]}


def test_likeliest_tags_equal_trying_all():
    rng = np.random.default_rng(1)
    tagger = chain_tagger.Tagger(rng.standard_normal((chain_tagger.BUCKETS, 3)), rng.standard_normal((3, 3)))
    for length in (1, 2, 5):
        rows = rng.integers(0, chain_tagger.BUCKETS, (length, 4))
        scores = tagger.features[rows].sum(axis=1)

        def total(tags):
            return sum(scores[i, t] for i, t in enumerate(tags)) + sum(tagger.moves[a, b] for a, b in itertools.pairwise(tags))

        allowed = [t for t in itertools.product(range(3), repeat=length) if all(b != 2 or a for a, b in itertools.pairwise((0, *t)))]
        assert chain_tagger.decode(tagger, rows) == list(max(allowed, key=total))
    rows, first = rng.integers(0, chain_tagger.BUCKETS, (500, 4)), rng.random(500) < 0.1
    first[0] = True
    edges = [*np.flatnonzero(first).tolist(), 500]
    apart = [tag for a, b in itertools.pairwise(edges) for tag in chain_tagger.decode(tagger, rows[a:b])]
    assert chain_tagger.likeliest(tagger, rows, first).tolist() == apart
