from proficio.operators import neural
from proficio.plans import model_jobs


def test_all_answers_count(spark, sf0001, monkeypatch):
    fit, trained_on = neural.fit, []

    def counted(kind, train, *args, **options):
        trained_on.append(train.count())
        return fit(kind, train, *args, **options)
    monkeypatch.setattr(neural, "fit", counted)
    found = model_jobs.export_diagnosis(spark, sf0001)
    responses, _ = model_jobs._prepared(spark, sf0001)
    assert trained_on == [responses.count()]
    assert found.select("user_id").distinct().count() == responses.select("user_id").distinct().count()
