"""Document fingerprints from spot signatures, in DataFrame functions only.

A spot is a very common word of the corpus (or the start of the text). Its signature is that word and the
chain of the next content words, skipping further common words. Running text is full of spots while lists
and menus around it are not, so the set of signatures follows the prose. A text with hardly any common word,
such as a table or one in a rare language, has spots at words chosen by their hash instead. Sets are compared by Jaccard similarity,
which the sizes alone bound from above: pairs whose sizes lie too far apart are never intersected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.functions.ordering import global_row_number
from clipframe.llm.storage import saved, text_or_empty

COMMON_WORDS = 100
CHAIN = 3
MARK = "\x01"


def _words(text: str) -> Column:
    return F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+")


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> list[str]:
    """The words that occur in most texts, at most ``most`` and one in 50 of all distinct words."""
    found = docs.select(F.explode(F.array_distinct(_words("text"))).alias("word")).where("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = found.orderBy(F.desc("n"), "word").limit(50 * most).collect()
    # In a small vocabulary fewer words count as common, so that content words remain.
    return [r["word"] for r in top[: len(top) // 50]]


def with_signatures(docs: DataFrame, text: str, name: str, common: list[str], chain: int = CHAIN) -> DataFrame:
    """``docs`` with the array column ``name``: the distinct signatures of ``text``, sorted.

    Spots are the words of ``common``. Where fewer than one content word in ten is followed by one, every fourth
    content word by its hash is a spot too, and more in texts of under 128 words (all in those of up to 32).
    Never empty: a text without words has the one signature of an empty start."""
    words = _words(text)
    # Common words are glued to the content word before them; splitting at blanks then leaves content words.
    glued = F.array_join(F.transform(words, lambda w: F.concat(F.when(w.isin(common), MARK).otherwise(" "), w)), "")
    items = docs.withColumn("_items", F.split(F.rtrim(glued), " +"))
    content = items.withColumn("_content", F.transform("_items", lambda x: F.substring_index(x, MARK, 1)))
    content = content.withColumn("_few", F.size(F.filter("_items", lambda x: F.contains(x, F.lit(MARK)))) * 10 < F.size("_items"))

    def drawn(item: Column) -> Column:
        place = F.pmod(F.xxhash64(item), F.lit(1024))
        return F.col("_few") & ((place < 256) | (place * F.size("_items") < 32 * 1024))

    def signature(item: Column, i: Column) -> Column:
        after = [F.get("_content", i + k) for k in range(1, chain + 1)]
        return F.when((i == 0) | F.contains(item, F.lit(MARK)) | drawn(item), F.xxhash64(F.substring_index(item, MARK, -1), *after))

    spots = F.array_compact(F.transform("_items", signature))
    return content.withColumn(name, F.array_sort(F.array_distinct(spots))).drop("_items", "_content", "_few")


def fingerprint(signatures: Column) -> Column:
    """The set as one string of 16 hexadecimal digits per signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their sizes rule out ``least``."""
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(smaller < least * larger, 0.0).otherwise(shared / (smaller + larger - shared))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited version, and how alike they and the next document are.

    Documents follow each other by descending ``doc_id`` (null last, ties in the order of the rows), the last
    followed by the first. The edit replaces the last third of a text's code points by the first as many of
    the next document. Null texts count as empty; repeated rows are documents of their own. ``docs`` must be a
    stored table, so that its rows are numbered alike each time they are read. Other columns are ignored.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"), F.monotonically_increasing_id().alias("row"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("row")]
    placed = global_row_number(rows.select("doc_id", "row", F.length("text").alias("n_chars")), order, "position").select("doc_id", "row", "n_chars", "position")
    count = placed.count()
    edits = placed.select("doc_id", F.col("row").alias("edited"), F.floor(F.col("n_chars") / 3).cast("int").alias("cut"), (F.col("position") % count + 1).alias("position"))
    donors = edits.join(placed.select("row", "position"), "position").drop("position")
    common = common_words(rows)
    # Both joins deal out the same two columns, so the texts are shuffled once; signatures are made after it.
    texts = rows.select("row", "text")
    given = with_signatures(texts.join(donors, "row"), "text", "next", common)
    given = given.select("doc_id", F.col("edited").alias("row"), "cut", F.left("text", F.col("cut")).alias("tail"), "next")
    both = with_signatures(texts.join(given, "row"), "text", "signatures", common).withColumn("n_chars", F.length("text"))
    both = both.withColumn("edited", F.concat(F.left("text", F.col("n_chars") - F.col("cut")), "tail")).drop("text", "tail")
    both = with_signatures(both, "edited", "edited_signatures", common)
    own, edited = F.col("signatures"), F.col("edited_signatures")
    return both.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(own).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"), likeness(own, F.col("next")).alias("near_next"),
    )


def signature_classes(docs: DataFrame, common: list[str] | None = None) -> DataFrame:
    """``doc_id, class_id, signatures`` of every row of ``docs``; texts with equal signatures have one ``class_id``.

    ``common`` are the common words to start signatures at, by default those of ``docs``; with a saved list,
    classes of different corpora can be compared. Null texts count as empty; rows without or with a repeated
    ``doc_id`` are rows of their own."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    signed = with_signatures(texts, "text", "signatures", common_words(texts) if common is None else common)
    return signed.select("doc_id", F.sha2(fingerprint(F.col("signatures")), 256).alias("class_id"), "signatures")


def similar_classes(classes: DataFrame, percent: int = 80) -> DataFrame:
    """``a, b, likeness`` of all pairs of different classes that share ``percent`` hundredths of their signatures.

    Sets are partitioned by length so that similar ones lie in the same or in neighbouring partitions. There they
    meet on their rarest signatures: as many as a set can lack in common with a similar one, plus one, so no pair
    is lost and frequent signatures hardly ever join. Pairs of too different lengths are dropped before their sets
    are read. The work grows with the number of similar pairs; copies count once. ``a`` is the smaller identifier."""
    sets = saved(classes.groupBy("class_id").agg(F.first("signatures").alias("signatures")), "signature-sets")
    n = F.size("signatures")
    # Rounded, so that lengths on the border of two partitions fall on the same side everywhere.
    part = F.floor(F.round(F.log(n) / F.log(F.lit(100 / percent)), 9)) if percent < 100 else n
    spots = sets.select("class_id", n.alias("n"), part.cast("long").alias("part"), F.explode("signatures").alias("signature"))
    counts = spots.groupBy("signature").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    # A signature of one set joins nothing, but it takes a place among the rarest: only the count of those is needed.
    ranked = spots.join(counts, "signature").groupBy("class_id", "n", "part").agg(F.array_sort(F.collect_list(F.struct("uses", "signature"))).alias("shared"))
    rarest = F.col("n") - F.floor((F.col("n") * percent + 99) / 100) + 1 - (F.col("n") - F.size("shared"))
    keys = ranked.where(rarest > 0).select("class_id", "n", "part", F.explode(F.slice("shared", 1, rarest.cast("int"))).alias("key"))
    keys = keys.select("class_id", "n", "part", "key.signature")
    longer = keys.select(F.col("class_id").alias("y"), F.col("n").alias("n_y"), "signature", F.explode(F.array(F.col("part"), F.col("part") - 1)).alias("part"))
    met = keys.withColumnsRenamed({"class_id": "x", "n": "n_x"}).join(longer, ["signature", "part"])
    met = met.where((F.struct("n_x", "x") < F.struct("n_y", "y")) & (F.col("n_x") * 100 >= F.col("n_y") * percent))
    pairs = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    both = pairs.join(sets.select(F.col("class_id").alias("a"), F.col("signatures").alias("_a")), "a")
    both = both.join(sets.select(F.col("class_id").alias("b"), F.col("signatures").alias("_b")), "b")
    shared = F.size(F.array_intersect("_a", "_b"))
    found = shared * 100 >= (F.size("_a") + F.size("_b") - shared) * percent
    return both.where(found).select("a", "b", likeness(F.col("_a"), F.col("_b")).alias("likeness"))
