"""Pseudonymize PII with keyed surrogates, using only Spark SQL functions.

Surrogates preserve the entity type and format: layout, case, script, a valid check digit and, for names, gender.
Every mention of an entity maps to the same surrogate across all documents, which preserves coreference.
Collision checks ensure that no two entities share a surrogate, and that no identifier or surname is replaced
with a real value from the corpus.

A name detected in one text is replaced in every text. The exception is a word that is lowercase in more texts
than not, such as Baker, which is replaced only in the texts where it is detected as a name.
"""

import hmac
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.errors import SettingsError
from funnelcast.functions.sql import aliased_columns, quote, quote_all
from funnelcast.llm.entities import (
    case_by_entity_type,
    classify_mention,
    mention_pattern,
    extract_mentions,
    extract_names,
    extract_titled_names,
    extract_words,
)
from funnelcast.llm.lookups import (
    fingerprint,
    unused_column_name,
    split_by_filter,
    with_lookup,
)
from funnelcast.llm.names import GIVEN_NAMES
from funnelcast.llm.rewriting import interleave, let, piece_end_offsets
from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import stored, stores_result, union_all
from funnelcast.sources.schemas import identifier

# After this many collisions, the format's value space is considered exhausted and longer surrogates are allowed.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8
_ENTITY_KEYS = ["kind", "value"]
_SPANS_TYPE = "array<struct<kind: string, start: int, length: int>>"


def replace_personal_data(
    docs: DataFrame, key: str, text_column: str = "text", name: str = "entities"
) -> DataFrame:
    """Replace names, emails, IP addresses, and phone, card, bank and national ID numbers with surrogates.

    Adds the column ``name`` with the ``kind``, zero-based ``start`` and ``length`` of each surrogate in the new text.
    The output is deterministic for a given ``key`` and corpus. Keep the key secret: it can be used to verify guesses
    of original values, and its digest appears in query plans. Tables containing original values are deleted from the
    checkpoint directory before the call returns.

    All rows are preserved, and duplicate texts get identical results. Null, empty and PII-free texts are unchanged
    and have no entities. Other columns pass through, including nulls, but an existing ``name`` column is overwritten.
    If two entities collide on a surrogate, the first in sort order gets it. Empty input produces empty output.
    """
    if not key:
        raise SettingsError("surrogates need a key")
    text_sql = f"string({identifier(text_column)})"
    text_key = fingerprint(F.expr(text_sql))
    edits = _plan_edits(
        docs.select(text_key.alias("key"), F.expr(text_sql).alias("text")), key
    )

    # Shuffle only the documents that may need edits.
    candidate_docs, clean_docs = split_by_filter(docs, text_key, edits.select("key"))
    plan_column = unused_column_name(docs, "_plan")
    rewrite_sql = let(
        f"""struct(
            {interleave("_gaps", "_pieces")} AS text,
            zip_with(_edits, {piece_end_offsets("_gaps", "_pieces")}, (_edit, _end) ->
                struct(_edit.kind AS kind, _end - length(_edit.text) AS start, length(_edit.text) AS length)
            ) AS spans
        )""",
        _names=_select_names_sql(text_sql, f"{plan_column}.borrowed"),
        _gaps=f"split({text_sql}, {mention_pattern('_names')})",
        _edits=f"coalesce({plan_column}.edits, array())",
        _pieces="_edits.text",
    )
    rewritten_docs = with_lookup(candidate_docs, text_key, edits, plan_column)
    rewritten_docs = rewritten_docs.withColumn(plan_column, F.expr(rewrite_sql))
    return (
        rewritten_docs.withColumns(
            {text_column: F.col(plan_column)["text"], name: F.col(plan_column)["spans"]}
        )
        .drop(plan_column)
        .union(
            clean_docs.withColumns(
                {text_column: F.expr(text_sql), name: F.array().cast(_SPANS_TYPE)}
            )
        )
    )


@stores_result
def _plan_edits(texts: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` and ordered ``edits`` (entity type and replacement) of each distinct text with mentions.

    ``borrowed`` holds the positions of corpus-level names among the text's distinct words.
    """
    texts_with_names = texts.filter(f"size({extract_names('text')}) > 0")
    untitled_sql = f"transform({extract_names('text')}, word -> struct(word, string(NULL) AS titled))"
    detected_names = texts_with_names.selectExpr(
        f"inline({extract_titled_names('text')} || {untitled_sql})"
    )
    names = stored(
        detected_names.selectExpr(
            "'name' AS kind", "lower(word) AS value", "titled"
        ).distinct()
    )
    name_positions = _find_corpus_name_positions(texts, names)
    candidate_texts, other_texts = split_by_filter(
        texts, F.col("key"), name_positions.select("key")
    )

    mentions_sql = let(
        extract_mentions("text", "_names"), _names=_select_names_sql("text", "borrowed")
    )
    nonempty_mentions_sql = f"explode(filter(array({mentions_sql}), _found -> size(_found) > 0)) AS mentions"
    mentions = stored(
        union_all(join_lookup(candidate_texts, name_positions, ["key"]), other_texts)
        .selectExpr("key", "borrowed", nonempty_mentions_sql)
        .dropDuplicates(["key"])
        .selectExpr("key", "borrowed", "posexplode(mentions) AS (place, mention)")
        .withColumns(
            {
                "borrowed": F.expr("if(place = 0, borrowed, NULL)"),
                "kind": F.expr(classify_mention()),
            }
        )
        .withColumn("value", F.expr(case_by_entity_type("identify")))
    )
    mapped_mentions = join_lookup(
        mentions,
        assign_surrogates(union_all(mentions.select(*_ENTITY_KEYS), names), key),
        _ENTITY_KEYS,
    )
    edits_sql = f"sort_array(collect_list(struct(place, kind, {case_by_entity_type('write')} AS text)))"
    return mapped_mentions.groupBy("key").agg(
        *aliased_columns(edits=edits_sql, borrowed="first(borrowed, true)")
    )


def _find_corpus_name_positions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """For each text ``key``, return the positions of ``names`` among its distinct words, excluding common words."""
    words = texts.selectExpr(
        "key", f"posexplode({extract_words('text')}) AS (place, word)"
    )
    normalized = words.select(
        "key",
        "place",
        *aliased_columns(
            value="lower(word)", is_lower="word = value AND word != upper(word)"
        ),
    )
    occurrences = stored(
        join_lookup(
            normalized, names.select("value"), ["value"], "left_semi"
        ).distinct()
    )
    proper_nouns = (
        occurrences.groupBy("value")
        .agg(*aliased_columns(lower_share="avg(int(is_lower))"))
        .filter("lower_share <= 0.5")
    )
    name_occurrences = join_lookup(
        occurrences.filter("NOT is_lower"), proper_nouns, ["value"], "left_semi"
    )
    return stored(
        name_occurrences.groupBy("key").agg(
            *aliased_columns(borrowed="collect_list(place)")
        )
    )


def _select_names_sql(text_sql: str, positions_sql: str) -> str:
    """Build SQL for the names detected in a text plus its words at ``positions_sql``, which may evaluate to null."""
    corpus_names_sql = let(
        f"transform({positions_sql}, _at -> _words[_at])",
        _words=extract_words(text_sql),
    )
    return f"array_union({extract_names(text_sql)}, if({positions_sql} IS NULL, array(), {corpus_names_sql}))"


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``value``) pair.

    Each attempt generates candidates for all pending entities. An entity is retried if its candidate is a real value,
    is already assigned or goes to another entity. Name surrogates respect ``titled`` if that column exists and is
    consistent across the name's rows.
    """
    grouped = union_all(
        entities, entities.limit(0).selectExpr("string(NULL) AS titled")
    ).groupBy(*_ENTITY_KEYS)
    originals = stored(
        grouped.agg(
            *aliased_columns(titled="if(min(titled) = max(titled), min(titled), NULL)")
        )
    )
    given_name_mapping = _build_given_name_mapping(entities.sparkSession, key)
    assigned = [given_name_mapping]
    pending = originals.join(given_name_mapping, _ENTITY_KEYS, "left_anti")
    secret = quote(_hmac_digest(key, "surrogates"))
    for attempt in count():
        candidates = pending.selectExpr(
            "*",
            f"sha2(concat({secret}, sha2(concat_ws('/', kind, {attempt}, value), 256)), 256) AS dice",
            f"{max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)} AS stretch",
        ).selectExpr(*_ENTITY_KEYS, f"{case_by_entity_type('draw')} AS surrogate")
        reserved = [
            originals.selectExpr("kind", "value AS surrogate"),
            *(df.select("kind", "surrogate") for df in assigned),
        ]
        by_surrogate = union_all(candidates, *reserved).groupBy("kind", "surrogate")
        accepted = by_surrogate.agg(
            *aliased_columns(value="min(value)", is_free="count(value) = count(*)")
        ).filter("is_free")
        assigned.append(stored(accepted.drop("is_free")))
        pending = stored(pending.join(assigned[-1], _ENTITY_KEYS, "left_anti"))
        if pending.isEmpty():
            return union_all(*assigned)


def _build_given_name_mapping(spark: SparkSession, key: str) -> DataFrame:
    """Map each known given name to a different one of the same script and gender, using a keyed cyclic permutation."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(names.lower().split(), key=lambda name: _hmac_digest(key, name))
        pairs += zip(cycle, cycle[1:] + cycle[:1])
    stack_sql = (
        f"stack({len(pairs)}, {', '.join(map(quote_all, pairs))}) AS (value, surrogate)"
    )
    return spark.range(1, numPartitions=1).selectExpr("'name' AS kind", stack_sql)


def _hmac_digest(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), "sha256").hexdigest()
