"""Porter2 stems and rule-table singulars."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.functions.stemming import singular_stems, singularise, stem_word, stem_words, trend_words

# Published English Snowball (Porter2) outputs.
KNOWN_STEMS = {
    "running": "run", "cats": "cat", "studies": "studi", "loving": "love", "going": "go",
    "consign": "consign", "consigned": "consign", "consignment": "consign",
    "consistency": "consist", "consistently": "consist", "consolation": "consol",
    "consolatory": "consolatori", "consolidate": "consolid", "consolingly": "consol",
    "conspicuously": "conspicu", "conspiracy": "conspiraci", "conspirator": "conspir",
    "constable": "constabl", "constancy": "constanc", "knackeries": "knackeri",
    "knaves": "knave", "kneaded": "knead", "knightly": "knight", "knitting": "knit",
    "knives": "knive", "generously": "generous", "generation": "generat",
    "communication": "communic", "arsenal": "arsenal", "hopping": "hop", "hoping": "hope",
    "happy": "happi", "skies": "sky", "dying": "die", "crying": "cri", "cried": "cri",
    "ties": "tie", "caresses": "caress", "ponies": "poni", "agreed": "agre", "feed": "feed",
    "sing": "sing", "troubled": "troubl", "sized": "size", "tanned": "tan",
    "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "filing": "file",
    "relational": "relat", "conditional": "condit", "rational": "ration",
    "digitizer": "digit", "radically": "radic", "differently": "differ", "vilely": "vile",
    "analogously": "analog", "predication": "predic", "operator": "oper",
    "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope",
    "callousness": "callous", "formality": "formal", "sensitivity": "sensit",
    "sensibility": "sensibl", "triplicate": "triplic", "formative": "format",
    "formalize": "formal", "electricity": "electr", "electrical": "electr",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "adjustable": "adjust", "defensible": "defens",
    "irritant": "irrit", "replacement": "replac", "dependent": "depend",
    "adoption": "adopt", "activate": "activ", "effective": "effect",
    "bowdlerize": "bowdler", "rate": "rate", "cease": "ceas", "roll": "roll",
    "innings": "inning", "proceeded": "proceed", "news": "news", "yelling": "yell",
    "saying": "say", "by": "by", "a1": "a1",
}


def test_known_stems(spark):
    words = sorted(KNOWN_STEMS)
    df = spark.createDataFrame([(words,)], "w array<string>")
    got = df.select(stem_words(F.col("w"))).first()[0]
    assert dict(zip(words, got)) == KNOWN_STEMS


def test_scalar_stem_and_null(spark):
    df = spark.createDataFrame([("running",), (None,)], "w string")
    assert [r[0] for r in df.select(stem_word(F.col("w"))).collect()] == ["run", None]


RULES = [("exact", "children", "child"), ("exact", "bus", "bus"), ("suffix", "ies", "y"),
         ("suffix", "xes", "x"), ("suffix", "ss", "ss"), ("suffix", "s", "")]


def test_singular_rules_first_match_wins(spark):
    cases = {"cities": "city", "boxes": "box", "glass": "glass", "cats": "cat",
             "children": "child", "bus": "bus", "table": "table"}
    df = spark.createDataFrame([(w,) for w in cases], "w string")
    got = {r.w: r.s for r in df.select("w", singularise(F.col("w"), RULES).alias("s")).collect()}
    assert got == cases


def test_singular_stems_of_repeated_words(spark):
    rows = [(["boxes", "is", "cities", "boxes"],), ([],), (None,), (["children", "running"],)] * 50
    df = spark.createDataFrame(rows, "w array<string>").coalesce(1)
    got = [r[0] for r in df.select(singular_stems(F.col("w"), RULES, 3)).collect()]
    assert got == [["box", "citi", "box"], [], None, ["child", "run"]] * 50


def test_trend_words_leave_the_task_distinct_and_without_gaps(spark):
    """Spark need not filter the lists again, which took longer than making them."""
    texts = ["Cats and cats, dogs", None, "", "and #tag", "dogs cat and dogs birds"]
    found = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1).select(
        "id", trend_words(F.col("text"), ["and"], lambda word: word.rstrip("s")).alias("words"))
    assert {r.id: r.words for r in found.collect()} == {
        0: ["cat", "dog"], 1: None, 2: [], 3: [], 4: ["dog", "cat", "bird"]}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "array_distinct" not in plan and "filter(" not in plan
