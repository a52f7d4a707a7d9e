"""Toxicity, quality, decontamination and personal data on made-up texts."""

from __future__ import annotations

import random
import re

from sitelens.llm import decontamination, pii, quality, toxicity


def test_toxicity_of_texts_kept_out_of_learning(spark, documents, prose):
    rng = random.Random(1)
    bad = ["grumblefish", "sockhead", "noodlebrain"]  # made-up insults
    labels = [(i, int(rng.random() < 0.3)) for i in range(600)]
    texts = [(i, prose(40, i) + (f" {rng.choice(bad)} you {rng.choice(bad)}" if toxic else "")) for i, toxic in labels]
    docs = documents([*texts, (1000, None), (1001, "")])
    table = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, table)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    fold = [r.doc_id for r in docs.where(toxicity.held_out("doc_id")).collect() if r.doc_id < 600]
    assert sum((scores[i] >= 0.5) == bool(dict(labels)[i]) for i in fold) >= 0.95 * len(fold)
    assert scores[1000] == scores[1001] < 0.5
    nothing = toxicity.train(docs, table.limit(0))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}


def test_quality_without_labels(documents, prose):
    good = [(i, ". ".join(prose(12, 20 * i + k) for k in range(8))) for i in range(150)]
    bad = [(1000 + i, " ".join(f"{w.upper()}!!" for w in prose(60, i).split())) for i in range(30)]
    bad += [(2000 + i, (prose(6, i) + " ") * 30) for i in range(30)]
    rated = {r.doc_id: r.keep for r in quality.rate(documents([*good, *bad, (5000, None), (5001, "")])).collect()}
    assert sum(rated[i] for i, _ in good) >= 145
    assert sum(rated[i] for i, _ in bad) <= 6
    assert not rated[5000] and not rated[5001]


def _distance(item: str, text: str) -> int:
    """Least edit distance of `item` to any part of `text`, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 20))
        assert decontamination.closest(item, text)[0] == _distance(item, text)


def test_passages_with_errors_are_found(spark, documents, prose):
    item = prose(20, 1)
    typed = list(item.upper())
    for i in range(10, 10 + 15 * decontamination.errors_allowed(item), 15):
        typed[i] = "#"
    wrong = "".join(typed)
    docs = documents([(1, f"É {prose(50, 2)}\n {wrong} end"), (2, prose(200, 3)), (3, None), (4, ""), (None, item), (5, wrong.replace("A", "#"))])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert set(found) == {1, None}
    assert docs.where("doc_id = 1").first().text[found[1].start : found[1].end] == wrong
    assert found[1].errors == decontamination.errors_allowed(item)
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).where("doc_id < 3").collect()] == [2]
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words_without_errors(spark, documents):
    texts = ["So: WHO wrote\n Hamlet? I know.", "Who wrote Hamlets?", "who wrote hamlet", "anywho wrote hamlet", "who wrote hamlot", "2+2 is 4"]
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, "2+2"), (3, " ")], "item_id long, text string")
    found = decontamination.find_passages(documents([*enumerate(texts)]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, texts[r.doc_id][r.start : r.end], r.errors) for r in found) == [
        (0, 1, "WHO wrote\n Hamlet", 0), (2, 1, "who wrote hamlet", 0), (5, 2, "2+2", 0),
    ]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
            ok = {
                "email": True,
                "ip": name == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[name]
            if ok:
                found.append((kind, m.start(), m.end()))
    return found


def test_personal_data_equals_plain_search(documents):
    rng = random.Random(3)
    bits = ["a", "@", "@", ".", ".", "_", "-", "+", "4", "255", "300", " ", "(", "é", "😀", "4111111111111111", "1.2.3.4", "x@y.com", "\n"]
    texts = [(i, "".join(rng.choices(bits, k=rng.randint(0, 50)))) for i in range(200)]
    texts.append((999, "a.b" * 20_000 + "@x" + ".y" * 20_000))
    docs = documents([*texts, (1000, None)])
    found = {r.doc_id: r for r in pii.find(docs).collect()}
    for i, text in texts:
        assert [tuple(x) for x in found[i].base] == _plain_spans(text), text[:100]
    assert found[1000].base == [] == found[1000].added


def test_forms_that_strict_patterns_miss_are_redacted(documents):
    # numbers and addresses are made up for the test, and none of the sentences is among the examples
    texts = ["Please phone (555) 010-4477 tonight", "Our new tel is 0171 555019.", "You can call Bob: 555-010-2368", "my card 3782 822463 10005 expired",
             "Invoice 20240117 has 1234567 lines", "Built 2024-01-17 10:45 from 1.2.3"]
    got = {r.doc_id: r.text for r in pii.redact(documents([*enumerate(texts)])).collect()}
    assert [got[i] for i in range(6)] == ["Please phone <phone> tonight", "Our new tel is <phone>.", "You can call Bob: <phone>", "my card <card> expired", *texts[4:]]


def test_redaction(documents):
    # the address, number and card are made up for the test
    docs = documents([(1, "é mail ann@example.com, call +1 (555) 010-9999!"), (2, "card 4111 1111 1111 1111"), (3, None), (4, "clean 12")])
    texts = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert texts == {1: "é mail <email>, call <phone>!", 2: "card <card>", 3: None, 4: "clean 12"}
    assert pii.redact(docs).columns == docs.columns
    assert pii.redact(docs.limit(0)).count() == 0


def test_places_in_a_text_full_of_numbers(documents):
    rng = random.Random(4)
    text = " é ".join(rng.choice(["+49 30 1234567", "1.2.3.4", "12", "a@b.cd"]) for _ in range(3000))
    row = pii.find(documents([(1, text), (2, "1234567, " * 30_000)])).where("doc_id = 1").first()
    want = {(0, m.start(), m.end()) for m in re.finditer("a@b.cd", text)} | {(1, m.start(), m.end()) for m in re.finditer(r"1\.2\.3\.4", text)}
    want |= {(3, m.start(), m.end()) for m in re.finditer(r"\+49 30 1234567", text)}
    assert {tuple(x) for x in row.base} == want
