"""Journal metadata: title and publisher from ranked sources.

Sources, by rank: the manual properties table, the stored Crossref record,
and the registry's JSON-LD record (title only).  Non-manual values are
cleaned (quotes trimmed, control characters deleted); journals whose final
publisher is a Crossref test account are removed.

Both JSON records live in the journal row itself, so extraction is a
projection: the registry's own nodes are filtered and reduced inside each row
with ``filter``/``transform``/``array_min``, and the only join is with the
small manual table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crosswalk.functions.json import (REGISTRY_ISSN_PREFIX, crossref_fields, first_or_scalar,
                                      json_child, json_text, parse_json_text, registry_nodes)
from crosswalk.functions.text import (clean_value, contains_ci, normalize_title, prefixed_id,
                                      trim_spaces)
from crosswalk.operators.checks import require_unique_key
from crosswalk.operators.filters import delete_matching
from crosswalk.operators.merge import broadcast_if_small
from crosswalk.operators.graph import cut_lineage
from crosswalk.operators.ranking import top_k_with_ties
from crosswalk.plans.common import open_store, publish
from crosswalk.sources.tables import JOURNAL_COLUMNS, Tables

KEY = "issn_l"
YEARLY_WORKS_SCHEMA = "struct<message:struct<breakdowns:struct<`dois-by-issued-year`:array<array<bigint>>>>>"
ISSN_TYPE_SCHEMA = "struct<message:struct<`issn-type`:array<struct<value:string,type:string>>>>"
TEST_ACCOUNT = "crossref test"  # publishers containing this text are test records


def own_nodes(issn_l: Column, api_raw_issn: Column) -> Column:
    """The registry nodes describing the journal's own ISSN-L, with titles as text.

    An array of structs ``(main_title, name)``; empty when the record has no
    own node, NULL when it has no ``@graph`` array.
    """
    own_id = prefixed_id(REGISTRY_ISSN_PREFIX, issn_l)
    nodes = F.filter(registry_nodes(api_raw_issn), lambda n: json_text(n, "$['@id']") == own_id)
    return F.transform(nodes, lambda n: F.struct(first_or_scalar(json_child(n, "$.mainTitle")).alias("main_title"),
                                                 first_or_scalar(json_child(n, "$.name")).alias("name")))


def with_sources(journal: DataFrame) -> DataFrame:
    """Journal rows plus c_title, c_publisher, own (own nodes), i_main, i_name, i_title."""
    cr = crossref_fields("api_raw_crossref")
    own = own_nodes(F.col(KEY), F.col("api_raw_issn"))
    df = journal.select(
        "*",
        trim_spaces(cr["message"]["title"]).alias("c_title"),
        trim_spaces(cr["message"]["publisher"]).alias("c_publisher"),
        own.alias("own"))
    i_main = F.array_min(F.transform("own", lambda n: n["main_title"]))
    i_name = F.array_min(F.transform("own", lambda n: n["name"]))
    return df.select("*", i_main.alias("i_main"), i_name.alias("i_name"),
                     F.coalesce(i_main, i_name).alias("i_title"))


def registry_title(own: Column) -> Column:
    """The title that a journal's own registry nodes give: the least mainTitle, else the least name."""
    return F.coalesce(F.array_min(F.transform(own, lambda n: n["main_title"])),
                      F.array_min(F.transform(own, lambda n: n["name"])))


def crossref_journal_info(journal: DataFrame) -> DataFrame:
    cr = crossref_fields("api_raw_crossref")
    return journal.select(KEY, trim_spaces(cr["message"]["title"]).alias("title"),
                          trim_spaces(cr["message"]["publisher"]).alias("publisher"))


def registry_journal_info(journal: DataFrame) -> DataFrame:
    """Per journal with an own registry node: min mainTitle, min name, and the pick."""
    own = own_nodes(F.col(KEY), F.col("api_raw_issn"))
    df = journal.select(KEY, own.alias("own")).where(F.size("own") > 0)
    main = F.array_min(F.transform("own", lambda n: n["main_title"]))
    name = F.array_min(F.transform("own", lambda n: n["name"]))
    return df.select(KEY, main.alias("main_title"), name.alias("name"),
                     F.coalesce(main, name).alias("title"))


def registry_own_nodes(journal: DataFrame) -> DataFrame:
    own = own_nodes(F.col(KEY), F.col("api_raw_issn"))
    return (journal.select(KEY, F.explode(own).alias("n"))
                   .select(KEY, F.col("n.main_title").alias("main_title"),
                           F.col("n.name").alias("name")))


def registry_title_ties(journal: DataFrame) -> DataFrame:
    own = own_nodes(F.col(KEY), F.col("api_raw_issn"))
    df = journal.select(KEY, own.alias("own"))
    cands = F.array_sort(F.array_distinct(F.filter(F.transform("own", lambda n: n["main_title"]),
                                                   lambda t: t.isNotNull())))
    df = df.select(KEY, F.size("own").alias("n_own"), cands.alias("candidates"))
    return (df.where((F.col("n_own") >= 2) & (F.size("candidates") >= 2))
              .select(KEY, "candidates", F.col("candidates")[0].alias("chosen")))


def _manual(journal_manual: DataFrame) -> DataFrame:
    n = require_unique_key(journal_manual, KEY, "journal_manual").n_rows
    m = journal_manual.select(KEY, F.col("title").alias("m_title"),
                              F.col("publisher").alias("m_publisher"),
                              F.lit(True).alias("m_present"))
    return broadcast_if_small(m, n)


def resolved(journal: DataFrame, journal_manual: DataFrame) -> DataFrame:
    """Every journal row with its new title and publisher, before the purge.

    Adds new_title, new_publisher, title_source, publisher_from_manual and
    purged next to the original columns and the extracted source values.
    Raises when journal_manual repeats a key.
    """
    s = with_sources(journal).join(_manual(journal_manual), KEY, "left")
    new_title = F.coalesce(F.col("m_title"), clean_value(F.coalesce("c_title", "i_title")))
    new_publisher = F.coalesce(F.col("m_publisher"), clean_value(F.col("c_publisher")))
    source = (F.when(F.col("m_title").isNotNull(), "manual")
               .when(F.col("c_title").isNotNull(), "crossref")
               .when(F.col("i_title").isNotNull(), "registry")
               .otherwise("none"))
    out = s.select("*", new_title.alias("new_title"), new_publisher.alias("new_publisher"),
                   source.alias("title_source"),
                   F.col("m_publisher").isNotNull().alias("publisher_from_manual"))
    return out.withColumn("purged", is_test_account(F.col("new_publisher")))


def is_test_account(publisher: Column) -> Column:
    """True for a Crossref test-account publisher; NULL publishers are never purged."""
    return F.coalesce(contains_ci(publisher, TEST_ACCOUNT), F.lit(False))


def resolve_journal_metadata(journal: DataFrame, journal_manual: DataFrame) -> DataFrame:
    """The journal table with resolved metadata and test-account journals removed."""
    r = delete_matching(resolved(journal, journal_manual), F.col("purged"))
    cols = [F.col("new_title").alias("title") if c == "title" else
            F.col("new_publisher").alias("publisher") if c == "publisher" else F.col(c)
            for c in JOURNAL_COLUMNS]
    return r.select(*cols)


def purge_candidates(journal: DataFrame, journal_manual: DataFrame) -> DataFrame:
    """The rows the purge removes (a side output of the metadata run)."""
    r = resolved(journal, journal_manual).where(F.col("purged"))
    return r.select(KEY, F.col("new_publisher").alias("publisher"),
                    F.col("publisher_from_manual").alias("from_manual"))


def title_source_breakdown(journal: DataFrame, journal_manual: DataFrame) -> DataFrame:
    counts = (resolved(journal, journal_manual).groupBy("title_source")
              .agg(F.count(F.lit(1)).alias("n_journals")))
    # at most four rows, so a global window over them is trivial
    total = F.sum("n_journals").over(Window.partitionBy())
    return counts.select("title_source", "n_journals",
                         (F.col("n_journals") / total).alias("share"))


def control_char_titles(journal: DataFrame) -> DataFrame:
    info = crossref_journal_info(journal)
    fields = info.select(KEY, F.explode(F.array(
        F.struct(F.lit("title").alias("field"), F.col("title").alias("raw")),
        F.struct(F.lit("publisher").alias("field"), F.col("publisher").alias("raw")))).alias("f"))
    f = fields.select(KEY, "f.field", "f.raw").withColumn("cleaned", clean_value(F.col("raw")))
    return f.where(F.col("raw").isNotNull() & (F.col("raw") != F.col("cleaned")))


def metadata_changes(journal: DataFrame, journal_manual: DataFrame) -> DataFrame:
    r = resolved(journal, journal_manual)
    differs = (~F.col("title").eqNullSafe(F.col("new_title")) |
               ~F.col("publisher").eqNullSafe(F.col("new_publisher")))
    return r.where(differs).select(
        KEY, F.col("title").alias("old_title"), "new_title",
        F.col("publisher").alias("old_publisher"), "new_publisher", "purged")


def journals_without_title(journal: DataFrame, journal_manual: DataFrame) -> DataFrame:
    r = resolved(journal, journal_manual).where(~F.col("purged") & F.col("new_title").isNull())
    return r.select(KEY, F.col("api_raw_crossref").isNotNull().alias("has_crossref"),
                    F.col("api_raw_issn").isNotNull().alias("has_registry"),
                    F.coalesce(F.size("own") > 0, F.lit(False)).alias("has_own_node"),
                    F.array_size("issns").cast("int").alias("n_issns"))


def publisher_journal_counts(journal: DataFrame, journal_manual: DataFrame) -> DataFrame:
    r = resolve_journal_metadata(journal, journal_manual)
    return r.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_journals"),
        F.sum(F.coalesce(F.array_size("issns"), F.lit(0))).cast("bigint").alias("n_issns"))


def top_publishers(journal: DataFrame, journal_manual: DataFrame, k: int = 20) -> DataFrame:
    counts = publisher_journal_counts(journal, journal_manual).where(F.col("publisher").isNotNull())
    return top_k_with_ties(counts.select("publisher", "n_journals"), "n_journals", k)


def publisher_yearly_output(journal: DataFrame, journal_manual: DataFrame) -> DataFrame:
    """Works registered per publisher and year of issue, from the journals' stored Crossref records.

    A record lists [year, number] pairs; a year listed twice adds both numbers
    and counts its journal once.
    """
    pairs = parse_json_text("api_raw_crossref", YEARLY_WORKS_SCHEMA)["message"]["breakdowns"]["dois-by-issued-year"]
    j = resolve_journal_metadata(journal, journal_manual).select("publisher", pairs.alias("pairs"))
    years = F.transform("pairs", lambda p: F.get(p, F.lit(0)))
    each = j.select("publisher", years.alias("years"), F.posexplode("pairs").alias("at", "pair"))
    year, number = F.get("pair", F.lit(0)), F.get("pair", F.lit(1))
    first = F.array_position("years", year) == F.col("at") + 1
    return (each.where(year.isNotNull() & number.isNotNull())
            .groupBy("publisher", year.cast("int").alias("year"))
            .agg(F.sum(number).alias("n_dois"), F.sum(first.cast("long")).alias("n_journals")))


def issn_media_types(journal: DataFrame) -> DataFrame:
    """Whether each ISSN is of the print or the electronic edition, by the stored records of either source.

    ``mixed`` where the evidence disagrees.  Other media and records without
    evidence say nothing.
    """
    listed = parse_json_text("api_raw_crossref", ISSN_TYPE_SCHEMA)["message"]["issn-type"]
    crossref = (journal.select(F.explode(listed).alias("i")).where(F.col("i.type").isin("print", "electronic"))
                .select(F.col("i.value").alias("issn"), F.lit("crossref").alias("source"), F.col("i.type").alias("medium")))
    nodes = journal.select(F.explode(registry_nodes("api_raw_issn")).alias("n")).select(
        json_text("n", "$['@id']").alias("id"), json_text("n", "$.format").alias("format"))
    medium = F.when(F.col("format") == "vocabularies/medium#Print", "print").when(F.col("format") == "vocabularies/medium#Online", "electronic")
    issn = F.regexp_extract("id", f"^{REGISTRY_ISSN_PREFIX}([^#]+)\\z", 1)
    registry = nodes.select(issn.alias("issn"), F.lit("registry").alias("source"), medium.alias("medium")).where("issn != ''")

    def agreed(value: Column) -> Column:
        return F.when(F.min(value) == F.max(value), F.min(value)).when(F.min(value).isNotNull(), "mixed")
    evidence = crossref.unionByName(registry).where("issn is not null and medium is not null")
    by_source = [agreed(F.when(F.col("source") == s, F.col("medium"))).alias(f"{s}_medium") for s in ("crossref", "registry")]
    return evidence.groupBy("issn").agg(*by_source, agreed(F.col("medium")).alias("medium"))


def title_duplicate_journals(journal: DataFrame, journal_manual: DataFrame) -> DataFrame:
    r = resolve_journal_metadata(journal, journal_manual).where(F.col("title").isNotNull())
    g = (r.select(normalize_title("title").alias("norm_title"), KEY)
          .groupBy("norm_title").agg(F.count(F.lit(1)).alias("n_journals"),
                                     F.array_sort(F.collect_list(KEY)).alias("journals")))
    return g.where(F.col("n_journals") >= 2)


# -- entry points over a folder of tables -----------------------------------

def _jm(spark, base_dir):
    t = Tables(spark, base_dir)
    return t.journal, t.journal_manual


def run_crossref_journal_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return crossref_journal_info(Tables(spark, base_dir).journal)


def run_registry_journal_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_journal_info(Tables(spark, base_dir).journal)


def run_registry_own_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_own_nodes(Tables(spark, base_dir).journal)


def run_registry_title_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_title_ties(Tables(spark, base_dir).journal)


def run_control_char_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return control_char_titles(Tables(spark, base_dir).journal)


def run_metadata(spark: SparkSession, base_dir: str,
                 out_root: str | None = None) -> dict[str, DataFrame]:
    """The metadata run: the new journal table plus the purged rows as a side output.

    The resolution (JSON extraction, manual join) is computed once and
    checkpointed; both outputs are written from it and committed together.
    """
    store = open_store(spark, out_root)
    t = Tables(spark, base_dir, store)
    r = cut_lineage(resolved(t.journal, t.journal_manual))
    kept = r.where(~F.col("purged"))
    journal = kept.select(*[F.col("new_title").alias("title") if c == "title" else
                            F.col("new_publisher").alias("publisher") if c == "publisher" else
                            F.col(c) for c in JOURNAL_COLUMNS])
    purged = r.where(F.col("purged")).select(
        KEY, F.col("new_publisher").alias("publisher"),
        F.col("publisher_from_manual").alias("from_manual"))
    return publish(store, {"journal": journal, "purged_journals": purged})


def run_resolve_journal_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_metadata(spark, base_dir)["journal"]


def run_purge_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_metadata(spark, base_dir)["purged_journals"]


def run_title_source_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_source_breakdown(*_jm(spark, base_dir))


def run_metadata_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return metadata_changes(*_jm(spark, base_dir))


def run_journals_without_title(spark: SparkSession, base_dir: str) -> DataFrame:
    return journals_without_title(*_jm(spark, base_dir))


def run_publisher_journal_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return publisher_journal_counts(*_jm(spark, base_dir))


def run_top_publishers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_publishers(*_jm(spark, base_dir))


def run_title_duplicate_journals(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_duplicate_journals(*_jm(spark, base_dir))


def run_publisher_yearly_output(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return publisher_yearly_output(t.journal, t.journal_manual)


def run_issn_media_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return issn_media_types(Tables(spark, base_dir).journal)
