import random
import re

from shoplens.llm import near_duplicates
from shoplens.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def edited(text, edits, r):
    words = text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = f"w{r.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark, prose):
    """Texts are made up: families of edited copies around the threshold, and odd rows."""
    r = random.Random(5)
    rows = []
    for family in range(6):
        base = prose(family, 120)
        rows += [edited(base, r.randrange(0, 7), r) for _ in range(25)]
    rows += [None, "", "  \n ", "one two", "ONE two", "one two three", "a b c d e", "É x y z w v", "é x y z w v", "x" * 5000]
    rows += [prose(99, 30_000)] * 2 + [prose(7, 20) + "\x0b" + prose(8, 20), prose(7, 20) + " " + prose(8, 20)]
    rows = list(enumerate(rows, 1))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {tuple(x) for x in got.collect()} == groups_by_all_pairs(rows)


def test_crowded_bands_give_the_same_groups_in_pieces(spark, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE", 7)
    r = random.Random(6)
    rows = [edited(prose(family, 100), r.randrange(1, 6), r) for family in range(2) for _ in range(60)]
    rows = list(enumerate(rows, 1))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {tuple(x) for x in got.collect()} == groups_by_all_pairs(rows)


def test_one_document_of_each_group_stays(spark, prose):
    text = prose(1, 50)
    rows = [(3, text, "x"), (2, text + " end", "y"), (9, None, None), (None, text, "z"), (5, prose(2, 50), "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {2, 9, None, 5}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
