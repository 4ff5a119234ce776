"""Personal data in texts, and the words around it that give it away.

Protected entities (addresses, numbers) are found by pattern.  Replacing them is not enough
where a name or a place always stands beside the same address: who knows the word knows the
entity.  How much a word reveals is estimated from the whole corpus.  The pointwise mutual
information of word and entity, as a share of the information content of the entity itself,
is 1 when the word never occurs without it and 0 when the two are unrelated.  Words above
the disclosure limit are reported with the entity, to be generalised or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelab.llm.spans import SPAN, all_matches, matches, redacted
from tracelab.llm.storage import stored
from tracelab.llm.templates import bind, fingerprints


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count(value: Column, least: int, most: int) -> Column:
    return F.length(_digits(value)).between(least, most)


def _address_parts(value: Column) -> Column:
    """Whether all four numbers are 255 at most."""
    return F.forall(F.split(value, "\\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


# Protected entities in the order in which spans that start together are listed.  A run of
# characters is entered only at its start or where the last match ended, and is not given
# back, so long runs without a match take linear time.
PROTECTED = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts),
    "card": (r"[0-9](?:[\x20-]?[0-9])++",
             lambda m: _digit_count(m, 12, 19) & F.call_function("luhn_check", _digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: _digit_count(m, 9, 15)),
}

TERM = r"\p{L}{3,}"
# Characters on either side of an entity in which words count as standing with it.
REACH = 60
# Texts are cut into blocks of this many characters, in which the words near an entity are
# looked up; a search from the start of a long text for each entity would take too long.
BLOCK = 4096


def _terms_near(text: Column, spans: Column) -> Column:
    """Every entity of a text with the distinct words beside it, all in lower case.

    A word that the edge of the reach may have cut is left out.
    """
    def of_entity(blocks: Column, span: Column) -> Column:
        def part(start: Column, size: Column) -> Column:
            return F.substring(F.get(blocks, F.floor(start / BLOCK).cast("int")), start % BLOCK + 1, size)

        first = F.greatest(span["start"] - REACH - 1, F.lit(0))
        before = F.when(first > 0, F.regexp_replace(part(first, span["start"] - first), r"^\p{L}+", "")).otherwise(
            part(first, span["start"]))
        after = part(span["end"], F.lit(REACH + 1))
        after = F.when(F.length(after) > REACH, F.regexp_replace(after, r"\p{L}+$", "")).otherwise(after)
        words = F.regexp_extract_all(F.lower(F.concat_ws(" ", before, after)), F.lit(TERM), F.lit(0))
        return F.struct(F.lower(span["value"]).alias("entity"), F.array_distinct(words).alias("terms"))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK).cast("int")),
                         lambda i: F.substring(text, i * BLOCK + 1, F.lit(BLOCK + REACH + 1)))
    return bind(blocks, lambda b: F.transform(spans, lambda s: of_entity(b, s)))


def _mentions(text: Column, words: Column) -> Column:
    """Spans of the given lower-case words wherever they stand as whole words in a text."""
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    return matches(text, pattern, "term", len(PROTECTED))


def find_private(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 limit: float = 0.7, min_documents: int = 3) -> DataFrame:
    """Personal data of every document.

    Returns ``key``, ``text_hash``, ``known`` (spans of protected entities, by start and
    then in the order of :data:`PROTECTED`) and ``private``, which adds every mention, in any
    text, of the words that disclose an entity (kind ``term``).  A word discloses an entity when
    the two stand together in at least ``min_documents`` documents that are not copies of one
    another, and the word holds at least ``limit`` of the entity's information content.

    Spans count code points from 0 and exclude their end.  Null and empty texts have none.
    Repeated rows are each returned and count as one text; other columns are ignored.  An empty
    table gives an empty result.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    base = stored(documents.select(F.col(key).alias("key"), value.alias("text")).select(
        "key", F.xxhash64("text").alias("text_hash"),
        all_matches(F.col("text"), PROTECTED).alias("known")), "entities")

    holders = documents.select(value.alias("text")).withColumn(
        "known", all_matches(F.col("text"), PROTECTED)).where(F.size("known") > 0)
    near = holders.select(
        F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"))[0].alias("print"),
        F.explode(_terms_near(F.col("text"), F.col("known"))).alias("e"))
    near = stored(near.select("text_hash", "print", "e.entity", F.explode("e.terms").alias("term")).distinct(),
                  "near_terms")

    total = float(max(base.select("text_hash").distinct().count(), 1))
    entities = (base.select("text_hash", F.explode("known").alias("e"))
                .select("text_hash", F.lower("e.value").alias("entity")).distinct()
                .groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") < total))

    def discloses(n_term: str) -> Column:
        """Whether a word in ``n_term`` texts holds enough of the entity's information."""
        shared = F.log(total * F.col("both") / (F.col("n_entity") * F.col(n_term)))
        return shared >= limit * F.log(total / F.col("n_entity"))

    # Copies of one text count once.
    together = (near.groupBy("entity", "term", "print").agg(F.count("*").alias("n"))
                .groupBy("entity", "term").agg(F.count("*").alias("prints"), F.sum("n").alias("both"))
                .where(F.col("prints") >= min_documents))
    # A word is in at least as many texts as it is in beside entities.  That alone rules out
    # common words, and only what is left is counted in all texts.
    beside = near.select("term", "text_hash").distinct().groupBy("term").agg(F.count("*").alias("n_beside"))
    together = stored(together.join(entities, "entity").join(beside, "term").where(discloses("n_beside")),
                      "joint_terms")
    wanted = stored(together.select("term").distinct(), "terms")
    held = stored(documents.select(value.alias("text")).select(F.xxhash64("text").alias("text_hash"), F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
        .join(wanted, "term").distinct(), "held_terms")
    terms = held.groupBy("term").agg(F.count("*").alias("n_term"))
    telling = together.join(terms, "term").where(discloses("n_term")).select("term").distinct()

    words = stored(held.join(telling, "term").groupBy("text_hash").agg(F.collect_list("term").alias("words")),
                   "telling_words")
    added = (documents.select(value.alias("text")).withColumn("text_hash", F.xxhash64("text"))
             .join(words, "text_hash").dropDuplicates(["text_hash"])
             .select("text_hash", _mentions(F.col("text"), F.col("words")).alias("terms")))
    terms = F.filter(F.coalesce(F.col("terms"), F.array().cast(SPAN)),
                     lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    return base.join(added, "text_hash", "left").select(
        F.col("key").alias(key), "text_hash", "known",
        F.array_sort(F.concat("known", terms)).alias("private"))


def sanitise(documents: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """Documents with their private spans replaced by the kind, as in ``<email>``.

    ``found`` is the result of :func:`find_private` for the same texts.
    """
    spans = found.groupBy("text_hash").agg(F.first("private").alias("_private"))
    joined = documents.withColumn("text_hash", F.xxhash64(F.coalesce(F.col(text), F.lit("")))).join(
        spans, "text_hash", "left")
    return joined.withColumn(text, F.when(F.size("_private") > 0, redacted(F.col(text), F.col("_private")))
                             .otherwise(F.col(text))).select(documents.columns)
