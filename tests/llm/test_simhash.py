"""SimHash classes against all pairs compared one by one."""

import random
import re

import pytest
import xxhash

from riskledger.llm.simhash import close_pairs, drop_near_copies, duplicate_classes, simhash


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    component = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_close_pairs(spark, max_bits):
    draw = random.Random(1)
    prints = {0, -1, -(1 << 63)}
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(6):
            for bit in draw.sample(range(64), 2):
                centre ^= 1 << bit
            prints.add(centre - (1 << 64) if centre >> 63 else centre)

    def near(a: int, b: int) -> bool:
        return 0 < ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits

    expected = {frozenset((a, b)) for a in prints for b in prints if near(a, b)}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    assert {frozenset(r) for r in close_pairs(table, max_bits).collect()} == expected


def test_classes(spark):
    draw = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "two words", "é É", "a b c " * 20_000]
    for _ in range(12):
        text = draw.choices(words, k=150)
        for _ in range(4):
            text[draw.randrange(150)] = draw.choice(words)
            texts.append(" ".join(text))
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    found = {r.doc_id: (r.print & (2**64 - 1), r.component) for r in duplicate_classes(docs).collect()}
    prints = {i: plain_print(t) for i, t in enumerate(texts)}
    components = plain_components(prints, 3)
    assert found == {i: (prints[i], components[i]) for i in prints}
    assert duplicate_classes(docs.limit(0)).count() == 0


def test_fingerprint_of_one_text():
    assert simhash("The cat sat on THE mat") & (2**64 - 1) == plain_print("the cat sat on the mat")


def test_one_document_of_each_class_stays(spark):
    rows = [(5, "same text here"), (3, "Same text HERE"), (3, "Same text HERE"), (9, "quite another text"), (None, "same text here"), (None, None)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted(
        [(3, "Same text HERE"), (9, "quite another text"), (None, "same text here"), (None, None)], key=str
    )
