from phrasestats import cli
from phrasestats.sinks.text import read_report
from phrasestats.sources.lines import _packed, read_count_files, read_sequence_files

#: Made-up count lines of two corpora; the second one's name has a space and an accent.
ONE = {
    "eng": ["new\t1990\t40", "york\t1990\t30", "the\t1990\t90", "the\r\t1990\t3", "old\t1990\t500", "x\tbad\t1"],
    "fré u": ["the\t1990\t70", "roi\t1990\t20", "autre\t1990\t300"],
}
TWO = {
    "eng": ["new york\t1990\t25", "the new\t1990\t20", "old york\t1990\t2", "new york\t1990\t3"],
    "fré u": ["the roi\t1990\t15", "the roi\t1990\t15"],
}


def write_both(spark, root):
    """The same lines as text files and as SequenceFiles, some split over two files."""
    for name, corpora in (("one", ONE), ("two", TWO)):
        for corpus, lines in corpora.items():
            place = f"{name}/{corpus}/{'1gram' if name == 'one' else '2gram'}"
            folder = root / "text" / place
            folder.mkdir(parents=True)
            (folder / "data-1").write_bytes("".join(f"{x}\n" for x in lines).encode())
            keyed = spark.sparkContext.parallelize([(7, x) for x in lines], 2)  # equal keys mean nothing
            keyed.saveAsSequenceFile(str(root / "sequence" / place))


def test_same_report_as_from_text(spark, tmp_path):
    write_both(spark, tmp_path)
    (tmp_path / "eng.txt").write_text("the\n")
    (tmp_path / "fre.txt").write_text("autre\n")
    stops = [f"--stop=eng={tmp_path}/eng.txt", f"--stop=fré u={tmp_path}/fre.txt"]
    found = {}
    for kind, order in (("text", ("one", "two")), ("sequence", ("one", "two")), ("sequence", ("two", "one"))):
        out = f"{tmp_path}/report-{kind}-{order[0]}"
        sources = [f"{tmp_path}/{kind}/{x}" for x in order]
        assert cli.main([*sources, out, f"--format={kind}", *stops], spark=spark) == 0
        found[kind, order[0]] = sorted(map(tuple, read_report(spark, out).collect()))
    assert found["text", "one"] == found["sequence", "one"] == found["sequence", "two"]
    phrases = {(r[0], r[3].split("\t")[1]) for r in found["text", "one"]}
    # Each corpus has its own stop words.
    assert phrases == {("eng", "new york"), ("eng", "old york"), ("fré u", "the roi")}


def test_records_keep_their_own_file_key_and_line(spark, tmp_path):
    write_both(spark, tmp_path)
    rows = read_sequence_files(spark, f"{tmp_path}/sequence/one", 1).collect()
    assert sorted(r.line for r in rows) == sorted(x for lines in ONE.values() for x in lines)
    assert {(r.corpus, r.row_key, r.source_arity) for r in rows} == {("eng", 7, 1), ("fré u", 7, 1)}
    assert len({r.src_file for r in rows}) == 4


def test_place_of_a_file_is_cheap_to_read_and_decoded(spark, tmp_path):
    for folder in ("corpus=a+b é", "corpus=corpus=x"):
        (tmp_path / folder / "1gram").mkdir(parents=True)
        (tmp_path / folder / "1gram" / "data 1%").write_text("new\t1990\t40\n")
    lines = read_count_files(spark, str(tmp_path), 1)
    assert {(r.corpus, r.src_file) for r in lines.collect()} == {
        ("a+b é", "corpus=a+b é/1gram/data 1%"), ("corpus=x", "corpus=corpus=x/1gram/data 1%")
    }
    # Every line has its file's path, and a search through all of it took most of the job's time.
    assert "regexp" not in lines._jdf.queryExecution().optimizedPlan().toString()


def test_records_leave_python_many_to_a_row():
    packed = list(_packed(iter([(i, f"w{i}") for i in range(5)]), 2))
    assert packed == [([0, 1], ["w0", "w1"]), ([2, 3], ["w2", "w3"]), ([4], ["w4"])]
