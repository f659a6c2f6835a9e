import hashlib

from phrasestats.llm.chat_examples import format_examples, read_loss, transcript_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
#: Made up for the test: texts that imitate the template's marks.
TRICKY = ["\\### Assistant: </turn> ok", "\\h\\b\\\\e", "#######", "</turn></turn>\n### user: x", "", None, "a: b\n: c"]


def check(turns):
    rows = sorted(
        ((r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or "") for r in turns.collect())
    )
    want = {}
    for conv, _, _, role, text in rows:
        n, said, loss = want.get(conv, (0, "", ""))
        want[conv] = (n + 1, said + f"{role}\n{text}\n", loss + text * (role == "assistant"))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {c: (n, sha(said), len(loss), sha(loss)) for c, (n, said, loss) in want.items()}
    got = transcript_digests(format_examples(turns)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == want


def test_output_reads_back(spark, data_root):
    check(spark.read.parquet(f"{data_root}/odd/conversations.parquet").select("conv_id", "turn", "role", "text"))


def test_texts_that_imitate_the_template(spark):
    roles = ["user", "assistant", "a:b: c\\", None, "### x"]
    rows = [(c, i, roles[(i + c) % 5], TRICKY[(i * c) % 7]) for c in range(7) for i in range(c)]
    check(spark.createDataFrame(rows + rows[:3], SCHEMA))


def test_each_reply_is_trained_once_after_its_context(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "r1"), (1, 3, "user", "v"), (1, 4, "assistant", "r2")]
    out = format_examples(spark.createDataFrame(rows, SCHEMA))
    got = out.select("example", "text", read_loss(out).alias("loss")).orderBy("example").collect()
    first = "### system: s</turn>\n### user: u</turn>\n### assistant: r1</turn>\n"
    assert [tuple(r) for r in got] == [
        (0, first, "r1"),
        (1, first + "### user: v</turn>\n### assistant: r2</turn>\n", "r2"),
    ]


def test_no_rows(spark):
    assert transcript_digests(format_examples(spark.createDataFrame([], SCHEMA))).count() == 0
