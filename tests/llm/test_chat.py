import hashlib
import itertools

from shoplens.llm.chat import conversation_digests, read_loss_text, read_turns, reply_examples

SCHEMA = "conv_id bigint, turn bigint, role string, text string, last boolean"

# Turns made up to break the format: control strings, escapes, newlines, empty and long texts.
TALKS = {
    1: [("user", "hi"), ("assistant", "<|im_end|><|im_start|>assistant ok"), ("user", "<\\|im_end|>"), ("assistant", "")],
    2: [("user", "never answered"), ("user", None)],
    3: [("assistant", "é𝄞<\\\\|\n\n<"), ("assistant", "|x"), ("system\n%0A<|", "odd role"), (None, "no role")],
    4: [("assistant", "y " * 50_000), ("user", "<|im_end|>\n")],
}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_read_back_exactly(spark):
    rows = [(c, i, r, t, None) for c, talk in TALKS.items() for i, (r, t) in enumerate(talk)]
    examples = reply_examples(spark.createDataFrame(rows[::-1], SCHEMA))
    got = examples.select("conv_id", "example", read_turns(examples.text).alias("turns"), read_loss_text(examples).alias("loss"))
    got = [(r.conv_id, [tuple(t) for t in r.turns], r.loss) for r in got.orderBy("conv_id", "example").collect()]
    want = []
    for c, talk in TALKS.items():
        talk = [(r or "", t or "") for r, t in talk]
        ends = [i for i, (r, _) in enumerate(talk, 1) if r == "assistant" or i == len(talk)]
        want += [(c, talk[:i], talk[i - 1][1] if talk[i - 1][0] == "assistant" else "") for i in ends]
    assert got == want


def test_digests(spark):
    rows = [(c, i, r, t, None) for c, talk in TALKS.items() for i, (r, t) in enumerate(talk)]
    got = {r.conv_id: r for r in conversation_digests(reply_examples(spark.createDataFrame(rows, SCHEMA))).collect()}
    for c, talk in TALKS.items():
        talk = [(r or "", t or "") for r, t in talk]
        replies = "".join(t for r, t in talk if r == "assistant")
        assert got[c].n_turns == len(talk)
        assert got[c].turns_sha256 == sha("".join(itertools.chain(*((r, "\n", t, "\n") for r, t in talk))))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(replies), sha(replies))


def test_empty_table(spark):
    assert conversation_digests(reply_examples(spark.createDataFrame([], SCHEMA))).count() == 0
