"""Language identification: held-out accuracy and the query's shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from sample_tables import data_dir
from chirpcorpus.operators import language as L
from chirpcorpus.plans import discovery
from chirpcorpus.plans.inputs import Inputs


def test_held_out_accuracy(spark):
    posts = discovery.canonical_texts(Inputs(spark, data_dir("sf0.01"))).where(
        L.has_declared_language(F.col("lang"))
    )
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(5))
    train, test = posts.where(bucket != 0), posts.where(bucket == 0)
    model = L.train_language_model(train)
    got = L.identify(model, test).select("lang", "identified_lang").collect()
    assert len(got) > 100
    right = sum(r["lang"] == r["identified_lang"] for r in got)
    majority = max(sum(r["lang"] == lang for r in got) for lang in {r["lang"] for r in got})
    assert right / len(got) >= 0.9
    assert right / len(got) >= majority / len(got) + 0.05


def test_small_made_up_languages(spark):
    # Made-up training sentences in three scripts, and odd inputs to label.
    train = [
        ("en", "the weather is nice and the people are happy today"),
        ("en", "we will meet at the station after the long meeting"),
        ("en", "this is a short english sentence with common words"),
        ("fa", "امروز هوا خوب است و مردم خوشحال هستند"),
        ("fa", "می‌خواهم بعد از جلسه به ایستگاه بروم"),
        ("fa", "این یک جمله کوتاه فارسی با واژه‌های رایج است"),
        ("ar", "الطقس جميل اليوم والناس سعداء في المدينة"),
        ("ar", "سوف نلتقي في المحطة بعد الاجتماع الطويل"),
        ("ar", "هذه جملة عربية قصيرة مع كلمات شائعة"),
        ("und", "zzzz"),
        (None, "nothing declared here"),
    ]
    df = spark.createDataFrame(train, "lang string, text string")
    model = L.train_language_model(df)
    todo = spark.createDataFrame(
        [("1", "the people will meet today"), ("2", "مردم امروز به ایستگاه می‌روند"),
         ("3", "الناس في المدينة اليوم"), ("4", None), ("5", "https://x.example/a @someone #")],
        "post_id string, text string",
    )
    got = {r["post_id"]: (r["identified_lang"], r["confidence"]) for r in L.identify(model, todo).collect()}
    assert got["1"][0] == "en" and got["2"][0] == "fa" and got["3"][0] == "ar"
    assert set(got) == {"1", "2", "3", "4", "5"}
    assert all(0.0 < c <= 1.0 for _, c in got.values())
    assert list(model.stages[0].labelsArray[0]) == ["ar", "en", "fa"]


def test_query_covers_every_undeclared_post(spark):
    root = data_dir("odd")
    got = discovery.language_identification(spark, root)
    assert got.columns == ["post_id", "declared_lang", "lang", "confidence"]
    posts = discovery.canonical_texts(Inputs(spark, root))
    undeclared = {r[0] for r in posts.where(~L.has_declared_language(F.col("lang"))).select("post_id").collect()}
    rows = got.collect()
    assert {r["post_id"] for r in rows} == undeclared
    assert all(r["declared_lang"] in (None, "und") and r["lang"] is not None for r in rows)
