import collections
import random
import re

from shoplens.llm.collocations import TRIGGER, find_collocations

SCHEMA = "text string, lang string, n int, score string, chunk string"


def brute_force(rows, least, top):
    """The same result from plain counters over every phrase."""
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if a >= least and len(p) > 1]
        longer = collections.Counter()
        for p in frequent:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], f[p])
        found = []
        for p in frequent:
            if not longer[p] or 100 * longer[p] < 80 * f[p]:
                cut = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                k = cut[1]
                found.append((-cut[0], -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def odd_rows():
    r = random.Random(3)
    words = ["the", "The", "of", "a", "é", "É", "x y", "long-word", "b", "\x00", "c", "d"]
    glue = [" "] * 12 + ["\t", "  ", ". ", ",", ";", ":", "!", "?", "\n", "\r\n", "\x0b", "\x0c"]
    rows = []
    for i in range(300):
        text = "".join(r.choice(words) + r.choice(glue) for _ in range(r.randint(0, 80)))
        rows.append((text, r.choice(["en", "en", "en", "fr", None, "", "two words"]), 1, "x", "y"))
    rows += [(None, "en", 1, None, None), ("", None, 1, "", ""), (" .. \t", "xx", 1, "", "")]
    rows += [rows[0]] * 40
    # Pieces far longer than a chunk: varied, of one word, and of two words in turn.
    rows += [(" ".join(r.choice(words) for _ in range(40 * TRIGGER)), "de", 1, "x", "y") for _ in range(5)]
    return rows + [("w " * 5000, "de", 1, "x", "y"), ("u v " * 5000, "de", 1, "x", "y")]


def test_against_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in ((3, 100_000), (10, 7)):
        assert sorted(map(tuple, find_collocations(docs, least, top).collect())) == brute_force(rows, least, top)


def test_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert find_collocations(spark.createDataFrame([(None, None, 1, "", ""), ("a b", "en", 1, "", "")], SCHEMA)).count() == 0
