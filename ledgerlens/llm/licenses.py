"""Licence statements in whole texts, by ordered signature rules.

Texts become lower-case words with one space between them.  A rule's pattern runs
only where the text has all words that the rule requires.  Detections that lie
within another one go, and of two that overlap the weaker one goes.  All of it is
column expressions, one pass over the texts and one small shuffle of detections.
"""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.license_rules import LEVELS, signature_rules
from ledgerlens.llm.tables import ids_and_text, read

RULE_TYPE = "array<struct<rule int, label string, level int, pattern string, words array<string>>>"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
OPENS, CLOSES = "\x01", "\x02"  # marks around a match; normalised text never holds them


def normalised(text: Column) -> Column:
    """``text`` as lower-case words (digits, letters, anything beyond ASCII), one space apart."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lowered, BETWEEN_WORDS, " "))


def places(words: Column, marked: Column) -> Column:
    """Numbers of the words for which ``marked(word)`` holds, ascending."""
    return F.filter(F.transform(words, lambda word, i: F.when(marked(word), i)), lambda i: i.isNotNull())


def detections(text: Column, words: Column) -> Column:
    """All matches of all rules in a normalised text: rule, label, level, start and end (last word).

    ``words``, a column of its own and not an expression, holds those of the text's
    words that some rule requires; every rule looks at it.
    """
    def matches(rule: Column) -> Column:
        return (F.array_contains(words, rule["words"][0])
                & (F.size(F.array_except(rule["words"], words)) == 0)
                & F.regexp_like(text, rule["pattern"]))

    def spans(rule: Column) -> Column:
        marked = F.split(F.regexp_replace(text, rule["pattern"], F.lit(f"{OPENS}$0{CLOSES}")), " ")
        return F.zip_with(places(marked, lambda word: word.startswith(OPENS)),
                          places(marked, lambda word: word.endswith(CLOSES)),
                          lambda start, end: F.struct(rule["rule"].alias("rule"), rule["label"].alias("label"),
                                                      rule["level"].alias("level"), start.alias("start"),
                                                      end.alias("end")))

    rules = F.from_json(F.lit(json.dumps(signature_rules())), RULE_TYPE)
    return F.flatten(F.transform(F.filter(rules, matches), spans))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every text, one row per row of ``docs`` (doc_id and text).

    Returns doc_id, n_words, n_base, first_word and last_word (places of the plain
    phrases and where the first and last of them start, words counted from 0),
    base_labels and labels (of the phrases; with those of all detections that stand),
    score (how sure the strongest detection is, 0 without any) and detections (those
    that stand, as label, level, start and end, in order of start).  NULL and empty
    texts have no words; repeated rows each get their row.
    """
    keywords = F.array(*map(F.lit, sorted({word for rule in signature_rules() for word in rule["words"]})))
    texts = ids_and_text(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                      normalised(F.col("text")).alias("text"))
    split = texts.select("row", "doc_id", "text", F.split("text", " ").alias("words"))
    gated = split.select("row", "doc_id", "text", F.when(F.col("text") == "", 0).otherwise(F.size("words")).alias("n_words"),
                         F.array_intersect("words", keywords).alias("words"))
    found = gated.select("row", "doc_id", F.col("n_words").cast("long"),
                         F.inline_outer(detections(F.col("text"), F.col("words"))))

    # Longer detections come first at equal starts, and stronger ones at equal places.
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "rule")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    inside = found.withColumn("inside", F.coalesce(reach >= F.col("end"), F.lit(False)))
    beside = Window.partitionBy("row", "inside").orderBy("start")
    weaker = (((F.lag("end").over(beside) >= F.col("start")) & (F.lag("level").over(beside) < F.col("level")))
              | ((F.lead("start").over(beside) <= F.col("end")) & (F.lead("level").over(beside) < F.col("level"))))
    judged = inside.withColumn("stands", F.col("start").isNotNull() & ~F.col("inside") & ~F.coalesce(weaker, F.lit(False)))

    base, stands = F.col("level") == list(LEVELS).index("phrase"), F.col("stands")
    sure = F.element_at(F.array(*map(F.lit, LEVELS.values())), F.col("level") + 1)
    return judged.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(base | stands, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(stands, sure)), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(stands, F.struct("start", "end", "label", "level")))).alias("detections"),
    ).drop("row")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of the whole corpus."""
    return scan_licenses(read(spark, folder, "documents"))
