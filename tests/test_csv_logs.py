"""CSV sources: layout columns are selected and typed, and seq follows file order."""

import pytest

from proficio.sources.csv_logs import read_log, write_csv


def test_multi_skill_csv_keeps_file_order(spark, tmp_path):
    # made-up log rows in the multi-skill layout, with an extra column
    first = tmp_path / "a.csv"
    first.write_text("user_id,problem_id,correct,list_skill_ids,extra\n7,501,1,10;12,x\n7,502,0.75,10,y\n")
    second = tmp_path / "b.csv"
    second.write_text("user_id,problem_id,correct,list_skill_ids\n8,501,0,,\n")
    df = read_log(spark, [str(first), str(second)], "multi_skill")
    rows = [tuple(r) for r in df.orderBy("seq").collect()]
    assert rows == [(7, 501, 1.0, "10;12", 0), (7, 502, 0.75, "10", 1), (8, 501, 0.0, None, 2)]
    out = tmp_path / "out"
    write_csv(df, str(out))
    assert any(p.name.endswith(".csv") for p in out.iterdir())


def test_missing_file_is_reported(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_log(spark, [str(tmp_path / "none.csv")], "multi_skill")


def test_any_text_survives(spark, tmp_path):
    # made-up cells that plain line-by-line reading would break
    names = ['say "hi"', '"', "two\nlines", "two\r\nlines\n", " outer ", "\ttab", "", None, "a,b;c", "é\u0301 中", "\\", '\\"', "#x", "null", '""', "'", "\n"]
    rows = [(i, name, f"topic {i}\n") for i, name in enumerate(names * 3)]
    table = spark.createDataFrame(rows, "row_pos long, name string, topic string")
    write_csv(table.repartitionByRange(4, "row_pos").sortWithinPartitions("row_pos").drop("row_pos"), str(tmp_path / "many"))
    got = read_log(spark, [str(tmp_path / "many")], "exercise_catalogue", "row_pos").select("row_pos", "name", "topic")
    assert [tuple(r) for r in got.orderBy("row_pos").collect()] == rows


def test_missing_columns_and_other_headings(spark, tmp_path):
    path = tmp_path / "quiz.csv"
    path.write_text("UserId,QuestionId,IsCorrect\n1,2,1\n3,x,0\n")
    with pytest.raises(ValueError):
        read_log(spark, [str(path)], "quiz")
    names = {"user_id": "UserId", "question_id": "QuestionId", "is_correct": "IsCorrect"}
    assert [tuple(r) for r in read_log(spark, [str(path)], "quiz", names=names).orderBy("seq").collect()] == [(1, 2, 1, 0), (3, None, 0, 1)]
