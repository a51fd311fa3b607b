"""Personal data in texts, and terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  How
many texts a term shares with one of these entities, against how many it
occurs in, tells how much of the entity's identity the term reveals; telling
terms are protected as well, wherever they stand.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.near_duplicates import text_key
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.session import checkpoint_root

# Patterns of personal data.  Possessive quantifiers and the checks for what
# stands before keep the search linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = [*PATTERNS, "term"]
CONTEXT_CHARACTERS = 60
DISCLOSURE = 0.5
CONTEXTS = 3


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is such an entity."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        # Luhn: every second digit from the right is doubled, and its digits are added.
        values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
        total = F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0)))
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def find_entities(texts: DataFrame) -> DataFrame:
    """Entities in ``text``, one row each: ``node``, ``kind``, ``start``, ``end``, ``value``.

    Matches are the leftmost ones that do not overlap, for each kind by
    itself.  Positions count characters from 0; ``end`` is exclusive.  The
    text between the matches gives their places.
    """
    found = []
    for kind, pattern in PATTERNS.items():
        rows = texts.where(F.col("text").contains(SIGNS[kind]) & F.col("text").rlike("@" if kind == "email" else "[0-9]"))
        gaps = F.transform(F.split("text", pattern, -1), F.length)
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        each = (rows.select("node", gaps.alias("gaps"), matches.alias("matches")).where(F.size("matches") > 0)
                .select("node", F.posexplode(F.arrays_zip("gaps", "matches")).alias("i", "m"))
                .where("m.matches is not null")
                .select("node", "i", F.col("m.gaps").alias("gap"), F.col("m.matches").alias("value")))
        upto = Window.partitionBy("node").orderBy("i")
        each = (each.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(upto))
                .where(_valid(kind, F.col("value"))))
        found.append(each.select("node", F.lit(kind).alias("kind"), (F.col("end") - F.length("value")).alias("start"), "end", "value"))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])


def entity_contexts(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """The ``CONTEXT_CHARACTERS`` before and after every entity: ``node``, ``value``, ``near`` (both sides) and their hash ``context``."""
    begin = F.greatest(F.col("start") - CONTEXT_CHARACTERS, F.lit(0))
    before = F.col("text").substr((begin + 1).cast("int"), (F.col("start") - begin).cast("int"))
    after = F.col("text").substr((F.col("end") + 1).cast("int"), F.lit(CONTEXT_CHARACTERS))
    return (entities.join(texts, "node").select("node", "value", F.concat_ws(" ", before, after).alias("near"))
            .withColumn("context", F.xxhash64("near")))


def terms_of(text: Column) -> Column:
    """Distinct words of a text that can be terms: lower case, three characters or more, with a letter, without digits and ``@``."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[\s]+")), lambda w: (F.length(w) >= 3) & w.rlike(r"\p{L}") & ~w.rlike("[@0-9]"))


def telling_terms(texts: DataFrame, holders: DataFrame, entities: DataFrame, disclosure: float, contexts: int) -> DataFrame:
    """Terms that disclose an entity: ``term``.

    The pointwise mutual information of term and entity over all distinct
    texts, divided by the entity's own information, is the share of its
    identity that the term reveals: 1 if the term occurs only with the entity,
    near 0 for common words.  A term counts from ``disclosure`` on, and only
    with ``contexts`` different contexts as evidence, so chance company and
    copied texts do not make a term telling.  A text is evidence once, or as
    often as the term stands right beside the entity there.  ``texts`` is the
    corpus, ``holders`` its distinct texts with entities.
    """
    around = entity_contexts(holders, entities).checkpoint()
    known = (around.groupBy("value").agg(F.countDistinct("context").alias("n"), F.countDistinct("node").alias("with_entity"))
             .where(F.col("n") >= contexts).drop("n").checkpoint())
    around = around.join(known, "value", "left_semi")
    beside = (around.select("value", "context", F.explode(terms_of(F.col("near"))).alias("term"))
              .groupBy("value", "term").agg(F.countDistinct("context").alias("beside")))
    once = around.groupBy("node", "value").agg(F.min("context").alias("context"))
    words = holders.join(once.select("node").distinct(), "node", "left_semi").select("node", F.explode(terms_of(F.col("text"))).alias("term"))
    both = (once.join(words, "node").groupBy("value", "term").agg(F.count("*").alias("joint"), F.countDistinct("context").alias("n"))
            .join(beside, ["value", "term"], "left").where(F.greatest("n", "beside") >= contexts).select("value", "term", "joint").checkpoint())
    asked = bounded_broadcast(both.select("term").distinct())
    copies = texts.groupBy("node").agg(F.count("*").alias("copies")).checkpoint()
    # Each of n copies counts as 1/n, so a text counts once without moving it.
    share = F.lit(1.0) / F.coalesce("copies", F.lit(1))
    spread = (texts.join(bounded_broadcast(copies.where("copies > 1")), "node", "left")
              .select(share.alias("share"), F.explode(terms_of(F.col("text"))).alias("term"))
              .join(asked, "term").groupBy("term").agg(F.round(F.sum("share")).alias("with_term")))
    every = F.lit(copies.count())
    information = F.log2(every / F.col("with_entity"))
    shared = F.log2(F.col("joint") * every / (F.col("with_entity") * F.col("with_term")))
    return (both.join(spread, "term").join(known, "value").where((information > 0) & (shared >= disclosure * information))
            .select("term").distinct())


def term_places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of the terms in all texts: ``node``, ``kind`` ("term"), ``start``, ``end``."""
    held = (texts.select("node", F.explode(terms_of(F.col("text"))).alias("term")).join(bounded_broadcast(terms), "term")
            .groupBy("node").agg(F.collect_set("term").alias("terms")).checkpoint())

    def step(done: Column, word: Column) -> Column:
        end = done["at"] + F.length(word)
        place = F.array(F.struct(done["at"].alias("start"), end.alias("end")))
        found = F.when(F.array_contains("terms", F.lower(word)), F.concat(done["found"], place)).otherwise(done["found"])
        return F.struct((end + 1).alias("at"), found.alias("found"))

    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("found"))
    places = F.aggregate(F.split("text", r"[\s]", -1), none, step)["found"]
    return (texts.join(bounded_broadcast(held), "node").select("node", F.lit("term").alias("kind"), F.inline(places)).distinct())


def find_disclosures(docs: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """All spans to protect, by text: ``node`` (the text's key), ``kind``, ``start``, ``end``.

    ``kind`` is email, ip, card, phone or term.  Null and empty texts have no
    spans; equal texts share their key and are searched once.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(text_key().alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    held = texts.where(F.col("text").rlike("[0-9@]")).groupBy("node").agg(F.first("text").alias("text")).checkpoint()
    entities = find_entities(held).checkpoint()
    terms = telling_terms(texts, held, entities, disclosure, contexts).checkpoint()
    return entities.select("node", "kind", "start", "end").unionByName(term_places(texts, terms))


def describe_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Spans of every document: ``doc_id``, a count per pattern kind, and ``base`` and ``spans`` as text.

    Both texts list ``kind:start:end`` by kind, then start, joined by commas;
    ``base`` leaves out terms.  One row for every row of ``docs``.
    """
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in PATTERNS]
    listed = (spans.groupBy("node").agg(*counts, F.array_sort(F.collect_list(F.struct(kind.alias("k"), "start", "end", "kind"))).alias("all")))

    def joined(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    listed = listed.select("node", *(f"n_{k}" for k in PATTERNS), joined(F.filter("all", lambda s: s["kind"] != "term")).alias("base"),
                           joined(F.col("all")).alias("spans"))
    return (docs.select("doc_id", text_key().alias("node")).join(listed, "node", "left").drop("node")
            .na.fill(0, [f"n_{k}" for k in PATTERNS]).na.fill("", ["base", "spans"]))


def protect_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets, such as ``[email]``.

    Of overlapping spans, the part already covered is not replaced again.  All
    columns and rows are kept; null texts stay null.
    """
    before = Window.partitionBy("node").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    parts = (spans.withColumn("_from", covered).where(F.col("end") > F.col("_from")).groupBy("node")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "_from"))).alias("_spans"), F.max("end").alias("_last")))

    def cut(start: Column, end: Column) -> Column:
        return F.col("text").substr((start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))

    text = F.concat(
        F.array_join(F.transform("_spans", lambda s: F.concat(cut(s["_from"], s["start"]), F.lit("["), s["kind"], F.lit("]"))), ""),
        cut(F.col("_last"), F.length("text")))
    keyed = docs.withColumn("_node", text_key()).join(parts.withColumnRenamed("node", "_node"), "_node", "left")
    return keyed.select(*(F.when(F.col("_spans").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(f"`{c}`")
                          for c in docs.columns))
