import random

from shoplens.llm.decontamination import find_benchmark_items, without_benchmark_items


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def alike_windows(text, item):
    words, n = text.lower().split(), len(item.split())
    own = shingle_set(item)
    for i in range(max(1, len(words) - n + 1)):
        window = shingle_set(" ".join(words[i : i + n]))
        if own and window and len(own & window) >= 0.75 * len(own | window):
            return True
    return False


def test_items_are_found_as_by_trying_all_windows(spark, prose):
    """Made-up items inside made-up documents: whole, edited, cut, and odd ones."""
    r = random.Random(3)
    items = [(i, prose(1000 + i, 14 + 3 * i)) for i in range(15)] + [(50, "too short"), (51, None), (52, "")]
    docs = [(0, None), (1, ""), (2, items[3][1].upper()), (3, "a b c"), (4, prose(5, 30_000) + " " + items[7][1])]
    for i in range(120):
        words = items[i % 15][1].split()
        for _ in range(r.choice([0, 0, 1, 2, 3])):
            words[r.randrange(len(words))] = "changed"
        docs.append((10 + i, f"{prose(i, r.randrange(60))} {' '.join(words[r.randrange(4):])}\n{prose(i + 500, 30)}"))
    docs += [(900 + i, prose(3000 + i, 200)) for i in range(30)]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(x.doc_id, x.item_id) for x in find_benchmark_items(frame, bench).collect()}
    want = {(d, i) for d, t in docs for i, s in items if t and s and alike_windows(t, s)}
    assert got <= want and len(want) > 50
    assert len(want - got) <= 0.01 * len(want)
    clean = without_benchmark_items(frame, bench)
    assert clean.columns == frame.columns and clean.count() == len(docs) - len({d for d, _ in got})


def test_similarity_does_not_depend_on_the_passes(spark, prose):
    """Made-up items that share their first half; documents hold them with two words changed."""
    items = [(i, f"{prose(i % 4, 12)} {prose(100 + i, 20)}") for i in range(40)]
    docs = [(i, f"{prose(i + 900, 40)} {t.rsplit(' ', 2)[0]} two changed") for i, t in items]
    frame, bench = (spark.createDataFrame(rows, f"{key} bigint, text string") for rows, key in ((docs, "doc_id"), (items, "item_id")))
    results = [sorted((x.doc_id, x.item_id, round(x.similarity, 9)) for x in find_benchmark_items(frame, bench, n).collect()) for n in (40, 13)]
    assert results[0] == results[1] and {(d, i) for d, i, _ in results[0]} >= {(i, i) for i in range(40)}


def test_empty_tables(spark):
    docs, bench = "doc_id bigint, text string", "item_id bigint, text string"
    some = [(1, "a b c d e f g h")]
    assert find_benchmark_items(spark.createDataFrame([], docs), spark.createDataFrame(some, bench)).count() == 0
    assert find_benchmark_items(spark.createDataFrame(some, docs), spark.createDataFrame([], bench)).count() == 0
