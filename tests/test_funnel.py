import os

import pytest

from proficio.plans import prepare_jobs
from proficio.plans.funnel_jobs import COUNTS, cleaning_funnel
from proficio.sources.tables import read_table

STEPS = {"answer_log": ["raw", "complete", "first", "core", "capped"], "skill_log": ["raw", "complete", "first", "capped", "core"],
         "quiz_answers": ["raw", "complete", "catalogued", "first", "capped", "core"],
         "exercise_attempts": ["raw", "complete", "catalogued", "first", "capped", "core"]}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_funnel_ends_with_the_prepared_responses(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    rows = sorted(cleaning_funnel(spark, folder).collect(), key=lambda r: r.position)
    prepared = {"answer_log": prepare_jobs.multi_skill, "skill_log": prepare_jobs.single_skill, "quiz_answers": prepare_jobs.quiz,
                "exercise_attempts": prepare_jobs.topic_catalogue}
    for name, steps in STEPS.items():
        found = [r for r in rows if r.dataset == name]
        assert [r.step for r in found] == steps and [r.position for r in found] == list(range(len(steps)))
        assert found[0].n_answers == read_table(spark, folder, name).count()
        for column in COUNTS:
            counts = [r[column] for r in found]
            assert counts == sorted(counts, reverse=True)
        last = prepared[name](spark, folder)
        ends = [last.responses.count(), *[last.responses.select(c).distinct().count() for c in ("user_id", "item_id")],
                last.item_concepts.select("concept_id").distinct().count()]
        assert [found[-1][c] for c in COUNTS] == ends


def test_counts_of_each_step_of_the_multi_skill_log(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    log = read_table(spark, folder, "answer_log").toPandas()
    found = {r.step: r for r in cleaning_funnel(spark, folder).where("dataset = 'answer_log'").collect()}
    skills = log.dropna(subset=["list_skill_ids"]).sort_values("seq").groupby("problem_id").list_skill_ids.first().str.split(";")
    complete = log.dropna(subset=["list_skill_ids", "correct"])
    for step, rows in {"raw": log, "complete": complete, "first": complete.drop_duplicates(["user_id", "problem_id"])}.items():
        concepts = skills[skills.index.isin(rows.problem_id)].explode()
        assert [found[step][c] for c in COUNTS] == [len(rows), rows.user_id.nunique(), rows.problem_id.nunique(), concepts.nunique()]
