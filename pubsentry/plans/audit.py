"""The authorship audit: which papers on a staff profile look foreign?

Pipeline (DataFrame transformations; short lists and bounded counts are
fetched while it is built, and rows that feed several steps are written
once):

1. **Population.**  Either the first N hits of each target's search,
   screened (:func:`pubsentry.operators.screening.screen_hits`), or every
   current profile passing the same tests (``audit_all``).
2. **Papers.**  Each passing profile's listed papers, the first ``pub_cap``
   by list position (a salted top-N, so the account holding a tenth of all
   papers is not one task), joined to the current paper of each stub.
   Stubs without a fetched paper still use a cap slot and become rejects.
3. **Judgement.**  Author test: best token-set score of the author pieces
   against the owner's name (>= 80), scored per paper by an Arrow UDF with no
   shuffle.  Venue test: best partial score of the journal name against the
   targets (> 75), scored once per distinct journal and joined back.
   ``VALID`` needs both (or the author test alone with
   ``require_venue=False``); anything else is ``MERAGUKAN`` (doubtful).
4. **Report.**  One row per profile and paper, flags labelled ``YA`` /
   ``TIDAK``.

The two standing audits are this one function with other arguments: ``audit_with_exclusions`` (exclusion list, 1000 candidates, all
years, raw year) and ``audit_recent_years`` (no exclusion list, all
candidates and listed papers, years 2022-2025 with normalised year labels).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..operators import authorship, current, dims, screening, venue
from ..operators.topn import first_n_per_group
from ..session import materialize
from ..sources.lists import exclusion_keys
from ..sources.tables import Tables

REPORT_COLUMNS = (
    "scholar_id",
    "pub_pos",
    "pub_id",
    "name",
    "affiliation",
    "email",
    "title",
    "authors",
    "year",
    "journal",
    "name_match",
    "venue_match",
    "status",
)

# Report headings of the audit workbook, in column order.
REPORT_HEADINGS = {
    "scholar_id": "ID Scholar",
    "name": "Nama",
    "affiliation": "Afiliasi Profil",
    "email": "Email",
    "title": "Judul Publikasi",
    "authors": "Penulis",
    "year": "Tahun",
    "journal": "Journal/Conference",
    "name_match": "Kesesuaian Nama",
    "venue_match": "Kesesuaian Afiliasi",
    "status": "Status",
}

VALID = "VALID"
DOUBTFUL = "MERAGUKAN"
UNKNOWN_YEAR = "Tidak Diketahui"
DEFAULT_PUB_CAP = 100

# Bib fields the audit reads; the others are never read or shuffled.
AUDIT_BIB_FIELDS = ("title", "author", "journal", "year")


@dataclass
class AuditOptions:
    limit: int | None = screening.DEFAULT_CANDIDATE_LIMIT
    pub_cap: int | None = DEFAULT_PUB_CAP
    use_exclusions: bool = True
    year_range: tuple[int, int] | None = None
    normalise_year: bool = False
    require_venue: bool = True
    accept_name_variants: bool = False
    enrich_authors: bool = False
    author_threshold: float = authorship.AUTHOR_THRESHOLD
    affiliation_threshold: float = screening.AFFILIATION_THRESHOLD
    venue_threshold: float = venue.VENUE_THRESHOLD
    student_marker: str = screening.STUDENT_MARKER


FLAGSHIP = AuditOptions()
RECENT_YEARS = AuditOptions(
    limit=None, pub_cap=None, use_exclusions=False, year_range=(2022, 2025), normalise_year=True
)


@dataclass
class AuditInputs:
    """The snapshot tables an audit reads, already merged to current rows."""

    targets: DataFrame
    profiles: DataFrame  # current profiles
    pub_stubs: DataFrame
    papers: DataFrame  # current papers
    publications: DataFrame  # raw rows, for reject reasons
    search_hits: DataFrame | None = None
    exclusions: DataFrame | None = None  # raw list with column nama
    biblio_records: DataFrame | None = None
    _keys: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def from_tables(cls, t: Tables, with_biblio: bool = False) -> AuditInputs:
        bib = ("title", "author", "journal", "year", "pub_year") if with_biblio else AUDIT_BIB_FIELDS
        return cls(
            targets=t.targets,
            profiles=current.current_profiles(t.profiles, ("scholar_id", "name", "affiliation", "email")),
            pub_stubs=t.pub_stubs,
            papers=current.current_papers(t.publications, ("scholar_id", "pub_id", "bib"), bib_fields=bib),
            publications=t.publications,
            search_hits=t.search_hits,
            exclusions=t.exclusions,
            biblio_records=t.biblio_records if with_biblio else None,
        )

    @classmethod
    def from_frames(
        cls,
        *,
        targets: DataFrame,
        profiles: DataFrame,
        pub_stubs: DataFrame,
        publications: DataFrame,
        search_hits: DataFrame | None = None,
        exclusions: DataFrame | None = None,
    ) -> AuditInputs:
        """Inputs from raw snapshot frames (for example, rows before a cut)."""
        return cls(
            targets=targets,
            profiles=current.current_profiles(profiles, ("scholar_id", "name", "affiliation", "email")),
            pub_stubs=pub_stubs,
            papers=current.current_papers(publications, ("scholar_id", "pub_id", "bib"), bib_fields=AUDIT_BIB_FIELDS),
            publications=publications,
            search_hits=search_hits,
            exclusions=exclusions,
        )

    def exclusion_keys(self) -> DataFrame:
        if self._keys is None:
            self._keys = exclusion_keys(self.exclusions)
        return self._keys


# ---------------------------------------------------------------------------
# Population


def screened_hits(inp: AuditInputs, opts: AuditOptions = FLAGSHIP) -> DataFrame:
    """Searched hits with their screening reason (NULL = passed)."""
    keys = inp.exclusion_keys() if opts.use_exclusions else None
    return screening.screen_hits(
        inp.search_hits,
        inp.targets,
        inp.profiles,
        keys,
        limit=opts.limit,
        threshold=opts.affiliation_threshold,
        student_marker=opts.student_marker,
    )


def searched_population(inp: AuditInputs, opts: AuditOptions = FLAGSHIP) -> DataFrame:
    """Passing profiles of the search step: scholar_id, name, affiliation, email."""
    ids = screening.passing_ids(screened_hits(inp, opts))
    return inp.profiles.join(ids, "scholar_id", "left_semi").select(
        "scholar_id", "name", "affiliation", "email"
    )


def full_population(inp: AuditInputs, opts: AuditOptions = FLAGSHIP) -> DataFrame:
    """Every current profile passing the screening tests, search or not."""
    return screening.screen_profiles(
        inp.profiles,
        inp.targets,
        inp.exclusion_keys(),
        threshold=opts.affiliation_threshold,
        student_marker=opts.student_marker,
    )


# ---------------------------------------------------------------------------
# Papers


def listed_stubs(population: DataFrame, pub_stubs: DataFrame, pub_cap: int | None) -> DataFrame:
    """Stubs of the population's profiles, the first ``pub_cap`` by position."""
    stubs = pub_stubs.select("scholar_id", "pub_pos", "pub_id").join(
        population.select("scholar_id"), "scholar_id", "left_semi"
    )
    if pub_cap is None:
        return stubs
    return first_n_per_group(stubs, ["scholar_id"], [F.col("pub_pos"), F.col("pub_id")], pub_cap)


def checked_counts(population: DataFrame, pub_stubs: DataFrame, pub_cap: int = DEFAULT_PUB_CAP) -> DataFrame:
    """Per passing profile: the smaller of its number of stubs and the cap."""
    per = pub_stubs.groupBy("scholar_id").agg(F.count("*").alias("n"))
    return population.select("scholar_id").distinct().join(per, "scholar_id", "left").select(
        "scholar_id", F.least(F.coalesce(F.col("n"), F.lit(0)), F.lit(pub_cap)).cast("long").alias("checked")
    )


def year_label(raw: Column) -> Column:
    """Integer text if the year parses, else the stripped text; a missing or
    empty year is ``Tidak Diketahui``."""
    parsed = text.parse_int(raw)
    return (
        F.when(raw.isNull() | (raw == ""), F.lit(UNKNOWN_YEAR))
        .when(parsed.isNotNull(), parsed.cast("string"))
        .otherwise(text.strip(raw))
    )


def listed_rows(inp: AuditInputs, population: DataFrame, opts: AuditOptions) -> DataFrame:
    """Listed stubs (capped) of the population with the owner's fields.

    Without a cap the population is written first and joined once: both
    sides are then plain exchanges, and Spark splits the rows of an account
    that lists a large part of all papers over many tasks."""
    if opts.pub_cap is None:
        population = materialize(population, "audit-population")
        stubs = inp.pub_stubs.select("scholar_id", "pub_pos", "pub_id")
    else:
        stubs = listed_stubs(population, inp.pub_stubs, opts.pub_cap)
    return stubs.join(population, "scholar_id", "inner").select(
        "scholar_id",
        "pub_pos",
        "pub_id",
        F.col("name").alias("owner_name"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.coalesce(F.col("affiliation"), F.lit("")).alias("affiliation"),
        F.coalesce(F.col("email"), F.lit("")).alias("email"),
    )


def attach_papers(listed: DataFrame, papers: DataFrame, opts: AuditOptions) -> DataFrame:
    """Join listed rows to their current paper (inner: unfetched stubs drop
    out here and are reported as rejects) and flatten the paper fields."""
    cited = [c for c in papers.columns if c == "num_citations"]
    rows = listed.join(papers.select("pub_id", "bib", *cited), "pub_id", "inner").select(
        *listed.columns,
        *cited,
        F.col("bib.title").alias("title_raw"),
        F.coalesce(F.col("bib.title"), F.lit("No Title")).alias("title"),
        F.col("bib.author").alias("author_raw"),
        F.col("bib.year").alias("year_raw"),
        F.coalesce(F.col("bib.journal"), F.lit("")).alias("journal"),
        *([F.col("bib")] if opts.enrich_authors else []),
    )
    if opts.year_range is not None:
        lo, hi = opts.year_range
        y = text.parse_int(F.col("year_raw"))
        rows = rows.where(y.isNull() | y.between(lo, hi))
    year = year_label(F.col("year_raw")) if opts.normalise_year else F.coalesce(F.col("year_raw"), F.lit(""))
    return rows.withColumn("year", year)


def papers_of(inp: AuditInputs, pub_ids: DataFrame) -> DataFrame:
    """Current papers of the given pub_ids only.

    The raw publications are cut to those ids before the latest-fetch merge,
    so only their rows are shuffled (the flagship audit reads at most 100
    papers of each candidate)."""
    return current.current_papers_of(
        inp.publications, pub_ids, ("pub_id", "bib", "num_citations"), AUDIT_BIB_FIELDS
    )


def papers_to_judge(inp: AuditInputs, population: DataFrame, opts: AuditOptions) -> DataFrame:
    """One row per population profile and listed paper that was fetched,
    with the owner's fields and the flat paper fields.  The listed rows are
    written once (they feed both the id list and the join)."""
    listed = materialize(listed_rows(inp, population, opts), "audit-listed")
    return attach_papers(listed, papers_of(inp, listed), opts)


def _pieces(inp: AuditInputs, rows: DataFrame, opts: AuditOptions) -> DataFrame:
    rows = rows.withColumn("pieces", authorship.author_pieces("author_raw"))
    if not opts.enrich_authors:
        return rows
    enriched = authorship.enrich_author_lists(
        rows.select("scholar_id", "pub_id", "bib").dropDuplicates(["pub_id"]), inp.biblio_records
    ).select("pub_id", F.col("pieces").alias("_enriched"))
    return (
        rows.drop("bib")
        .join(enriched, "pub_id", "left")
        .withColumn("pieces", F.coalesce(F.col("_enriched"), F.col("pieces")))
        .drop("_enriched")
    )


def judge(inp: AuditInputs, rows: DataFrame, opts: AuditOptions) -> DataFrame:
    """Add the author and venue flags and the status; keeps ``scores``."""
    rows = _pieces(inp, rows, opts)
    rows = rows.withColumn("scores", authorship.score_authors("owner_name", "pieces"))
    rows = rows.withColumn("best_score", authorship.best_of("scores"))
    name_ok = F.col("best_score") >= F.lit(opts.author_threshold)
    if opts.accept_name_variants:
        rows = authorship.with_name_keys(rows, "owner_name", "pieces")
        name_ok = name_ok | authorship.variant_match_of_keys("owner_name")
    rows = rows.withColumn("name_ok", name_ok).drop("_owner_tokens", "_piece_tokens")
    rows = venue.venue_flags(rows, inp.targets, opts.venue_threshold)
    ok = F.col("name_ok") & F.col("venue_ok") if opts.require_venue else F.col("name_ok")
    return rows.withColumn("status", F.when(ok, F.lit(VALID)).otherwise(F.lit(DOUBTFUL)))


def report(judged: DataFrame, *extra: str) -> DataFrame:
    """The report columns of judged rows, flags labelled YA / TIDAK, and the
    ``extra`` columns: ``title_raw`` and ``year_raw`` as fetched, or
    ``num_citations``."""
    return judged.select(
        "scholar_id",
        "pub_pos",
        "pub_id",
        "name",
        "affiliation",
        "email",
        "title",
        text.join_authors("pieces").alias("authors"),
        "year",
        "journal",
        text.yes_no("name_ok").alias("name_match"),
        text.yes_no("venue_ok").alias("venue_match"),
        "status",
        *extra,
    )


def audit(
    inp: AuditInputs, opts: AuditOptions = FLAGSHIP, population: DataFrame | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """The audit report (columns :data:`REPORT_COLUMNS`, then ``extra``) of
    the searched population, or of ``population`` when given."""
    if population is None:
        population = searched_population(inp, opts)
    return report(judge(inp, papers_to_judge(inp, population, opts), opts), *extra)


def audit_all(
    inp: AuditInputs,
    opts: AuditOptions | None = None,
    only_ids: DataFrame | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Audit every screened current profile: no search step, no paper cap.
    ``only_ids`` restricts the work to some profiles (a refresh)."""
    opts = opts or AuditOptions(pub_cap=None)
    population = full_population(inp, opts)
    if only_ids is not None:
        population = population.join(only_ids, "scholar_id", "left_semi")
    return audit(inp, opts, population, extra)


def sort_report(rep: DataFrame) -> DataFrame:
    """Status ascending, then author and venue labels descending; ties by
    profile and list position, so the order is total."""
    return rep.orderBy(
        F.col("status").asc(),
        F.col("name_match").desc(),
        F.col("venue_match").desc(),
        F.col("scholar_id").asc(),
        F.col("pub_pos").asc(),
    )


# ---------------------------------------------------------------------------
# Side outputs and summaries


def audit_rejects(inp: AuditInputs, opts: AuditOptions = FLAGSHIP) -> DataFrame:
    """Hits that failed screening and listed papers that were never fetched.

    Columns: query, hit_rank, scholar_id, pub_id, reason."""
    screened = screened_hits(inp, opts)
    failed = screened.where(F.col("reason").isNotNull()).select(
        "query", "hit_rank", "scholar_id", F.lit(None).cast("string").alias("pub_id"), "reason"
    )
    population = inp.profiles.join(screening.passing_ids(screened), "scholar_id", "left_semi")
    stubs = materialize(listed_stubs(population, inp.pub_stubs, opts.pub_cap), "audit-listed")
    # Of all fetched papers only the listed ones are looked at.
    fetched = dims.rows_with_ids(inp.publications.select("pub_id"), stubs, "pub_id").distinct()
    missing = stubs.join(fetched, "pub_id", "left_anti").select(
        F.lit(None).cast("string").alias("query"),
        F.lit(None).cast("int").alias("hit_rank"),
        "scholar_id",
        "pub_id",
        F.lit("publication_not_found").alias("reason"),
    )
    return failed.unionByName(missing)


def audit_summary(rep: DataFrame, passing: DataFrame) -> DataFrame:
    """total, valid, doubtful report rows and passing profiles, in one
    aggregation over the tagged union of both inputs (zeros when empty)."""
    rows = rep.select(F.lit(1).alias("_k"), "status", F.lit(None).cast("string").alias("scholar_id"))
    ids = passing.select(F.lit(2).alias("_k"), F.lit(None).cast("string").alias("status"), "scholar_id")
    both = rows.unionByName(ids)
    return both.agg(
        F.count_if(F.col("_k") == 1).alias("total"),
        F.count_if(F.col("status") == VALID).alias("valid"),
        F.count_if(F.col("status") == DOUBTFUL).alias("doubtful"),
        F.count_distinct(F.col("scholar_id")).alias("profiles"),
    )


def anomaly_report(inp: AuditInputs, opts: AuditOptions = FLAGSHIP) -> DataFrame:
    """Audit rows failing the author test, with the best score and the
    first author reaching it."""
    population = searched_population(inp, opts)
    judged = judge(inp, papers_to_judge(inp, population, opts), opts)
    return judged.where(~F.col("name_ok")).select(
        "scholar_id",
        "pub_id",
        "name",
        "title",
        "year",
        "journal",
        "best_score",
        authorship.closest_piece("pieces", "scores", "best_score").alias("closest_author"),
    )


def profile_match_rates(rep: DataFrame) -> DataFrame:
    """Per profile: rows, author matches, non-matches and the match share."""
    agg = rep.groupBy("scholar_id").agg(
        F.count("*").alias("total"), F.count_if(F.col("name_match") == "YA").alias("matched")
    )
    return agg.select(
        "scholar_id",
        "total",
        "matched",
        (F.col("total") - F.col("matched")).alias("unmatched"),
        (F.lit(100.0) * F.col("matched") / F.col("total")).alias("matched_pct"),
    )


def doubtful_by_year(rep: DataFrame) -> DataFrame:
    """Valid and doubtful rows per parsed publication year (NULL as one
    group)."""
    agg = rep.groupBy(text.parse_int(F.col("year")).alias("year_int")).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("status") == VALID).alias("valid"),
        F.count_if(F.col("status") == DOUBTFUL).alias("doubtful"),
    )
    return agg.withColumn("doubtful_pct", F.lit(100.0) * F.col("doubtful") / F.col("total"))


def doubtful_by_venue(rep: DataFrame, top: int = 50) -> DataFrame:
    """Top venues by doubtful rows.  The ranking window has no partition key
    but sees one row per venue after a map-side combined aggregation, and
    the limit lets Spark keep only the top rows per task before the final
    single-partition step."""
    from pyspark.sql import Window

    agg = rep.groupBy(text.strip(F.lower(F.col("journal"))).alias("venue")).agg(
        F.count("*").alias("papers"),
        F.count_if(F.col("status") == DOUBTFUL).alias("doubtful"),
    )
    topk = agg.orderBy(F.col("doubtful").desc(), F.col("venue").asc()).limit(top)
    w = Window.orderBy(F.col("doubtful").desc(), F.col("venue").asc())
    return topk.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "venue",
        "papers",
        "doubtful",
        (F.lit(100.0) * F.col("doubtful") / F.col("papers")).alias("doubtful_pct"),
    )


def top_doubtful_profiles(rep: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` profiles with most doubtful rows, ties by share then id."""
    from pyspark.sql import Window

    agg = rep.groupBy("scholar_id").agg(
        F.count_if(F.col("status") == DOUBTFUL).alias("doubtful"),
        F.count("*").alias("total"),
        F.first("name").alias("name"),
    )
    order = [
        F.col("doubtful").desc(),
        (F.col("doubtful") / F.col("total")).desc(),
        F.col("scholar_id").asc(),
    ]
    topk = agg.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return topk.select(
        F.row_number().over(w).cast("int").alias("rank"), "scholar_id", "name", "doubtful", "total"
    )
