"""Stages of the document pipeline on small tables. All texts are made up."""

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, n_chars int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)


def words(name, count):
    return " ".join(f"{name}{k}" for k in range(count))


def test_near_duplicates_share_four_fifths_of_five_words(spark):
    block = words("a", 100) + " " + words("b", 22)  # similarity 0.81
    edits = " ".join("x" if k % 20 == 10 else f"c{k}" for k in range(400))  # 0.86 on three words, 0.60 on five
    rows = [(1, words("a", 100)), (2, block), (3, words("c", 400)), (4, edits)]
    left = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


def test_near_duplicates_are_found_by_row(spark):
    rows = [(7, words("a", 50)), (7, words("b", 50)), (7, words("b", 50)), (5, words("c", 50)), (9, words("c", 50)),
            (None, words("c", 50)), (None, words("d", 50)), (None, words("d", 50))]
    left = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert sorted(((r.doc_id, r.text[0]) for r in left.collect()), key=str) == [(5, "c"), (7, "a"), (7, "b"), (None, "d")]


def test_repeats_are_cut_from_rows_without_an_id(spark):
    passage = words("passage", 20)
    rows = [(None, f"{passage} first"), (3, f"{passage} second"), (None, f"{passage} third"), (3, f"{passage} fourth")]
    left = corpus_pipeline.cut_repeats(spark, documents(spark, rows), "").collect()
    assert len(left) == 4 and all(r.n_chars == len(r.text) for r in left)
    assert [r.doc_id for r in left if passage in r.text] == [3]


def test_stages_return_other_columns_unchanged(spark):
    """Columns named like the stages' own, odd rows and an empty table."""
    passage = words("passage", 20)
    extra = "row_key bigint, new_text string, text_hash bigint, row string, kept int, spans string, chunk int, n_words int, size int"
    rows = [(i, t, 7, i or 0, "a", 5, "r", 1, None, 2, 3, 4) for i, t in [
        (1, passage + " one"), (2, f"{passage} {words('other', 20)}"), (3, None), (4, ""), (None, "é " * 40_000), (6, "short")]]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {extra}")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeats):
        got = stage(spark, docs, "")
        assert got.schema.simpleString() == docs.schema.simpleString()
        by_id = {r.doc_id: r for r in got.collect()}
        assert len(by_id) == 6
        for i, text, *others in rows:
            assert list(by_id[i][3:]) == others[1:]
            if i not in (2, None):
                assert by_id[i].text == text and by_id[i].n_chars == 7
        assert stage(spark, docs.limit(0), "").count() == 0
    assert passage not in by_id[2].text and by_id[2].n_chars == len(by_id[2].text)


def test_contaminated_documents_go(spark, data_root):
    """A benchmark passage within a text of its own length; other rows and a column of the same name as one used inside stay."""
    folder = f"{data_root}/sf0.001"
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    docs = spark.createDataFrame([(1, item, 5), (1, "clean", 5), (2, None, 5)], "doc_id bigint, text string, text_hash int")
    left = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert sorted(map(tuple, left.collect())) == [(1, "clean", 5), (2, None, 5)]
