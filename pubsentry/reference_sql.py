"""DuckDB SQL stating what the table-only jobs return.

Each query runs over views named like the snapshot tables (``profiles``,
``publications``, ...).  The tests run them in DuckDB and compare the rows
with the Spark jobs'.  The token-sort and partial scores are stated with
an exact LCS identity (see :func:`LCS`); the token-set author scores, over
names with non-ASCII letters, are checked by other tests.

``STRIP`` removes leading and trailing white space as Python's
``str.strip`` does (the Unicode white-space characters plus U+001C..U+001F).
"""

from __future__ import annotations

# White-space class of Python's str.isspace, for RE2.
_WS = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def STRIP(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def INT_TEXT(expr: str) -> str:
    """Integer of a stripped text that is an optional sign and ASCII digits
    fitting 32 bits, else NULL."""
    s = STRIP(expr)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END)"


def PIECES(expr: str) -> str:
    """Author pieces of an author string (empty list for NULL or '')."""
    return (
        f"(CASE WHEN {expr} IS NULL OR {expr} = '' THEN []::VARCHAR[] "
        f"ELSE string_split_regex({STRIP(expr)}, ', | and | & ') END)"
    )


CURRENT_PROFILES_SQL = """
SELECT scholar_id, name, affiliation, email, interests, citedby, captured_at
FROM (SELECT *, row_number() OVER (PARTITION BY scholar_id ORDER BY captured_at DESC) AS rn
      FROM profiles) WHERE rn = 1
"""

CURRENT_PUBLICATIONS_SQL = """
SELECT scholar_id, pub_id, bib, num_citations, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY pub_id ORDER BY fetched_at DESC) AS rn
      FROM publications) WHERE rn = 1
"""

_CUR_PROF = f"({CURRENT_PROFILES_SQL})"
_CUR_PUB = f"({CURRENT_PUBLICATIONS_SQL})"

AUTHOR_MENTIONS_SQL = f"""
WITH p AS (SELECT scholar_id, pub_id, {PIECES('bib.author')} AS pieces FROM {_CUR_PUB})
SELECT scholar_id, pub_id, CAST(unnest(generate_series(1, len(pieces))) AS INTEGER) AS position,
       unnest(pieces) AS author
FROM p WHERE len(pieces) > 0
"""

YEAR_FIELD_CONFLICTS_SQL = f"""
SELECT scholar_id, pub_id, bib.year AS year, bib.pub_year AS pub_year
FROM {_CUR_PUB}
WHERE bib IS NOT NULL
  AND coalesce({STRIP('bib.year')}, '') <> coalesce({STRIP('bib.pub_year')}, '')
"""

CITATION_GROWTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM publications),
r AS (SELECT *,
        row_number() OVER (PARTITION BY pub_id ORDER BY fetched_at) AS a,
        row_number() OVER (PARTITION BY pub_id ORDER BY fetched_at DESC) AS z,
        count(DISTINCT fetched_at) OVER (PARTITION BY pub_id) AS n
      FROM d)
SELECT f.pub_id, l.scholar_id, f.n AS n_fetches,
       f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at,
       f.num_citations AS first_citations, l.num_citations AS last_citations,
       l.num_citations - f.num_citations AS growth
FROM r f JOIN r l ON f.pub_id = l.pub_id AND f.a = 1 AND l.z = 1
WHERE f.n >= 2
"""

PROFILE_CHANGE_LOG_SQL = """
WITH d AS (SELECT DISTINCT scholar_id, captured_at, name, affiliation, email FROM profiles),
p AS (SELECT *,
        lag(name) OVER w AS old_name, lag(affiliation) OVER w AS old_affiliation,
        lag(email) OVER w AS old_email, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY scholar_id ORDER BY captured_at))
SELECT scholar_id, 'name' AS field, old_name AS old_value, name AS new_value, captured_at AS changed_at
FROM p WHERE rn > 1 AND old_name IS DISTINCT FROM name
UNION ALL
SELECT scholar_id, 'affiliation', old_affiliation, affiliation, captured_at
FROM p WHERE rn > 1 AND old_affiliation IS DISTINCT FROM affiliation
UNION ALL
SELECT scholar_id, 'email', old_email, email, captured_at
FROM p WHERE rn > 1 AND old_email IS DISTINCT FROM email
"""

DETECT_NEW_PROFILES_SQL = f"""
WITH f AS (SELECT scholar_id, min(captured_at) AS first_seen FROM profiles GROUP BY scholar_id)
SELECT c.scholar_id, c.name, c.affiliation, c.email, f.first_seen
FROM {_CUR_PROF} c JOIN f USING (scholar_id)
WHERE f.first_seen >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

ORPHAN_PUBLICATIONS_SQL = """
SELECT pub_id, arg_max(scholar_id, fetched_at) AS scholar_id, count(*) AS n_rows
FROM publications
WHERE pub_id NOT IN (SELECT pub_id FROM pub_stubs)
GROUP BY pub_id
"""

FETCH_COVERAGE_SQL = """
WITH p AS (SELECT pub_id, arg_max(bib IS NOT NULL, fetched_at) AS has_bib
           FROM publications GROUP BY pub_id)
SELECT s.scholar_id, count(*) AS listed, count(p.pub_id) AS fetched,
       count(*) - count(p.pub_id) AS missing, count(*) FILTER (WHERE p.has_bib) AS with_bib
FROM pub_stubs s LEFT JOIN p USING (pub_id)
GROUP BY s.scholar_id
"""

LOAD_ROSTER_SQL = f"""
SELECT {STRIP('scholar_id')} AS scholar_id, coalesce({STRIP('name')}, '') AS name
FROM roster
WHERE scholar_id IS NOT NULL AND {STRIP('scholar_id')} <> ''
"""

ROSTER_REJECTS_SQL = f"""
SELECT scholar_id AS roster_id, NULL::VARCHAR AS scholar_id, NULL::VARCHAR AS pub_id, 'blank_id' AS reason
FROM roster WHERE scholar_id IS NULL OR {STRIP('scholar_id')} = ''
"""

ROSTER_FROM_URLS_SQL = f"""
WITH r AS (SELECT scholar_id AS raw_id, {STRIP('scholar_id')} AS sid,
                  coalesce({STRIP('name')}, '') AS name FROM roster)
SELECT CASE WHEN regexp_matches(sid, '^[A-Za-z][A-Za-z0-9+.-]*://[^?#]*[?]([^#]*&)?user=')
            THEN regexp_extract(sid, '[?&]user=([^&#]*)', 1) ELSE sid END AS scholar_id,
       name, raw_id
FROM r WHERE sid IS NOT NULL AND sid <> ''
"""

LOAD_EXCLUSIONS_SQL = f"""
SELECT DISTINCT {STRIP('lower(nama)')} AS name_key FROM exclusions
WHERE nama IS NOT NULL AND {STRIP('lower(nama)')} <> ''
"""

UNUSED_EXCLUSIONS_SQL = f"""
SELECT name_key FROM ({LOAD_EXCLUSIONS_SQL})
WHERE name_key NOT IN (SELECT {STRIP('lower(name)')} FROM {_CUR_PROF} WHERE name IS NOT NULL)
"""

VERIFY_EMAIL_DOMAIN_SQL = f"""
WITH p AS (SELECT scholar_id, {STRIP('lower(email)')} AS e FROM {_CUR_PROF}),
d AS (SELECT scholar_id,
             CASE WHEN e IS NULL OR e = '' THEN NULL ELSE split_part(e, '@', -1) END AS domain FROM p),
t AS (SELECT DISTINCT lower(email_domain) AS td FROM targets),
m AS (SELECT d.scholar_id, d.domain,
             arg_max(t.td, length(t.td) * 1000000 - ascii(t.td)) AS matched_domain
      FROM d LEFT JOIN t ON d.domain = t.td OR d.domain LIKE '%.' || t.td
      GROUP BY d.scholar_id, d.domain)
SELECT scholar_id, domain, matched_domain, matched_domain IS NOT NULL AS verified FROM m
"""

def NAME_KEY(n: str) -> str:
    """Name key: text before the first comma, lower-cased, punctuation to
    spaces, academic title tokens dropped."""
    cleaned = f"regexp_replace(split_part(lower({n}), ',', 1), '[^\\p{{L}}\\p{{Nd}}\\s]', ' ', 'g')"
    tokens = f"string_split_regex({STRIP(cleaned)}, '{_WS}+')"
    kept = f"list_filter({tokens}, lambda x: x <> '' AND x NOT IN ('dr', 'prof', 'h', 'hj', 'ir', 'drs', 'dra', 'kh'))"
    return f"CASE WHEN {n} IS NULL THEN NULL ELSE array_to_string({kept}, ' ') END"


NORMALIZE_PERSON_NAMES_SQL = f"""
SELECT scholar_id, name, {NAME_KEY('name')} AS name_key FROM {_CUR_PROF}
"""

NAME_COLLISIONS_SQL = f"""
SELECT name_key, count(DISTINCT scholar_id) AS n_profiles, list_sort(list(DISTINCT scholar_id)) AS scholar_ids
FROM ({NORMALIZE_PERSON_NAMES_SQL})
WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key HAVING count(DISTINCT scholar_id) >= 2
"""

SHARED_PAPERS_SQL = f"""
WITH k AS (SELECT DISTINCT
             regexp_replace({STRIP('lower(bib.title)')}, '{_WS}+', ' ', 'g') AS title_key,
             coalesce({STRIP('bib.year')}, '') AS year_key, scholar_id
           FROM {_CUR_PUB} WHERE bib IS NOT NULL AND bib.title IS NOT NULL)
SELECT title_key, year_key, count(*) AS n_profiles, list_sort(list(scholar_id)) AS scholar_ids
FROM k GROUP BY title_key, year_key HAVING count(*) >= 2
"""


def _sdg_sql(year_from: int, year_to: int) -> str:
    return f"""
WITH r AS (SELECT {STRIP('scholar_id')} AS scholar_id, coalesce({STRIP('name')}, '') AS name
           FROM roster WHERE scholar_id IS NOT NULL AND {STRIP('scholar_id')} <> ''),
c AS {_CUR_PROF},
p AS {_CUR_PUB},
q AS (SELECT p.* FROM p
      WHERE p.bib IS NOT NULL
        AND {INT_TEXT('p.bib.pub_year')} BETWEEN {year_from} AND {year_to}
        AND EXISTS (SELECT 1 FROM keywords k WHERE position(k.keyword IN lower(p.bib.title)) > 0))
SELECT r.scholar_id, q.pub_id, r.name AS author, q.bib.title AS title, q.bib.pub_year AS year,
       coalesce(q.num_citations, 0) AS citations,
       coalesce(c.affiliation, 'Tidak tersedia') AS affiliation,
       'https://scholar.google.com/scholar?oi=bibs&hl=en&q=' || replace(q.bib.title, ' ', '+') AS scholar_url
FROM r JOIN c ON r.scholar_id = c.scholar_id
JOIN pub_stubs s ON s.scholar_id = c.scholar_id
JOIN q ON q.pub_id = s.pub_id
"""


SDG_PUBLICATIONS_SQL = _sdg_sql(2024, 2024)
SDG_BY_YEAR_RANGE_SQL = _sdg_sql(2020, 2025)
SDG_PUBLICATION_COUNT_SQL = f"SELECT count(*) AS n FROM ({SDG_PUBLICATIONS_SQL})"

SDG_REJECTS_SQL = f"""
WITH r AS (SELECT scholar_id AS roster_id, {STRIP('scholar_id')} AS sid FROM roster),
c AS {_CUR_PROF},
p AS {_CUR_PUB},
found AS (SELECT r.* FROM r WHERE sid <> '' AND sid IN (SELECT scholar_id FROM c))
SELECT roster_id, NULL::VARCHAR AS scholar_id, NULL::VARCHAR AS pub_id, 'blank_id' AS reason
FROM r WHERE sid IS NULL OR sid = ''
UNION ALL
SELECT roster_id, sid, NULL, 'profile_not_found' FROM r
WHERE sid IS NOT NULL AND sid <> '' AND sid NOT IN (SELECT scholar_id FROM c)
UNION ALL
SELECT f.roster_id, f.sid, s.pub_id,
       CASE WHEN p.pub_id IS NULL THEN 'publication_not_found'
            WHEN p.bib IS NULL THEN 'missing_bib'
            ELSE 'invalid_year' END
FROM found f JOIN pub_stubs s ON s.scholar_id = f.sid
LEFT JOIN p ON p.pub_id = s.pub_id
WHERE p.pub_id IS NULL OR p.bib IS NULL
   OR (p.bib.pub_year IS NOT NULL AND p.bib.pub_year <> ''
       AND NOT regexp_matches({STRIP('p.bib.pub_year')}, '^[+-]?[0-9]+$'))
"""

SDG_BY_PROFILE_SQL = f"""
WITH c AS {_CUR_PROF},
p AS {_CUR_PUB},
q AS (SELECT p.* FROM p
      WHERE p.bib IS NOT NULL AND {INT_TEXT('p.bib.pub_year')} = 2024
        AND EXISTS (SELECT 1 FROM keywords k WHERE position(k.keyword IN lower(p.bib.title)) > 0)),
h AS (SELECT DISTINCT s.scholar_id, q.pub_id, q.num_citations
      FROM pub_stubs s JOIN c ON c.scholar_id = s.scholar_id JOIN q ON q.pub_id = s.pub_id)
SELECT scholar_id, count(*) AS n_papers, sum(coalesce(num_citations, 0))::BIGINT AS citations
FROM h GROUP BY scholar_id
"""

SDG_TITLE_KEYWORDS_SQL = f"""
SELECT p.scholar_id, p.pub_id, k.keyword, k.lang
FROM {_CUR_PUB} p JOIN keywords k ON position(k.keyword IN lower(p.bib.title)) > 0
WHERE p.bib IS NOT NULL AND p.bib.title IS NOT NULL
"""

SDG_KEYWORD_COUNTS_SQL = f"""
SELECT k.keyword, {INT_TEXT('p.bib.pub_year')} AS year, count(DISTINCT p.pub_id) AS n_papers
FROM {_CUR_PUB} p JOIN keywords k ON position(k.keyword IN lower(p.bib.title)) > 0
WHERE p.bib IS NOT NULL AND {INT_TEXT('p.bib.pub_year')} IS NOT NULL
GROUP BY 1, 2
"""

def TOKEN_SORT(expr: str) -> str:
    """White-space tokens sorted by code point, joined by one space."""
    return f"array_to_string(list_sort(list_filter(string_split_regex({expr}, '{_WS}+'), lambda t: t <> '')), ' ')"


def LCS(x: str, y: str) -> str:
    """Longest common subsequence length: with ``y'`` = y with len(x) copies
    of U+0001 before, between and after its characters,
    LCS(x, y) = len(y') - levenshtein(x, y').  DuckDB's levenshtein counts
    bytes, so this holds for ASCII text (all affiliations in the tables)."""
    pad = f"repeat(chr(1), length({x}))"
    y2 = f"({pad} || array_to_string(list_transform(string_split({y}, ''), lambda ch: ch || {pad}), ''))"
    return f"(length({y2}) - levenshtein({x}, {y2}))"


def RATIO(x: str, y: str) -> str:
    return (
        f"(CASE WHEN length({x}) + length({y}) = 0 THEN 100.0 "
        f"ELSE 200.0 * {LCS(x, y)} / (length({x}) + length({y})) END)"
    )


MATCH_AFFILIATION_SQL = f"""
WITH a AS (SELECT coalesce(affiliation, '') AS affiliation, count(*) AS n_profiles
           FROM {_CUR_PROF} GROUP BY 1),
t AS (SELECT target, {TOKEN_SORT('lower(target)')} AS ty FROM targets),
p AS (SELECT a.affiliation, a.n_profiles, t.target, {TOKEN_SORT('lower(a.affiliation)')} AS tx, t.ty
      FROM a CROSS JOIN t),
s AS (SELECT affiliation, n_profiles, target, {RATIO('tx', 'ty')} AS score FROM p),
b AS (SELECT affiliation, n_profiles, max(score) AS best_score FROM s GROUP BY 1, 2)
SELECT b.affiliation, b.best_score,
       (SELECT min(s.target) FROM s WHERE s.affiliation = b.affiliation AND s.score = b.best_score) AS best_target,
       b.best_score >= 75 AS passes, b.n_profiles
FROM b
"""

_SCREENED = f"""
h AS (SELECT query, hit_rank, scholar_id FROM (
        SELECT *, row_number() OVER (PARTITION BY query ORDER BY hit_rank) AS rn
        FROM search_hits WHERE query IN (SELECT target FROM targets)) WHERE rn <= 1000),
c AS {_CUR_PROF},
ex AS ({LOAD_EXCLUSIONS_SQL}),
m AS ({MATCH_AFFILIATION_SQL}),
r AS (SELECT h.query, h.hit_rank, h.scholar_id,
        CASE WHEN c.scholar_id IS NULL THEN 'profile_not_found'
             WHEN c.name IS NULL THEN 'missing_name'
             WHEN {STRIP('lower(c.name)')} IN (SELECT name_key FROM ex) THEN 'excluded_name'
             WHEN NOT coalesce(m.passes, false) THEN 'affiliation_mismatch'
             WHEN contains(lower(coalesce(c.email, '')), 'student.uin-tirtakencana.ac.example') THEN 'student_email'
        END AS reason
      FROM h LEFT JOIN c ON c.scholar_id = h.scholar_id
      LEFT JOIN m ON m.affiliation = coalesce(c.affiliation, ''))
"""

SCREEN_CANDIDATES_SQL = f"WITH {_SCREENED} SELECT DISTINCT scholar_id FROM r WHERE reason IS NULL"

SCREENING_FUNNEL_SQL = f"""
WITH {_SCREENED}
SELECT query, coalesce(reason, 'passed') AS outcome, count(*) AS n_hits FROM r GROUP BY 1, 2
"""

CHECKED_PUBLICATION_COUNTS_SQL = f"""
WITH {_SCREENED},
ok AS (SELECT DISTINCT scholar_id FROM r WHERE reason IS NULL),
n AS (SELECT scholar_id, count(*) AS n FROM pub_stubs GROUP BY 1)
SELECT ok.scholar_id, least(coalesce(n.n, 0), 100)::BIGINT AS checked
FROM ok LEFT JOIN n USING (scholar_id)
"""

AUDIT_REJECTS_SQL = f"""
WITH {_SCREENED},
ok AS (SELECT DISTINCT scholar_id FROM r WHERE reason IS NULL),
st AS (SELECT s.* FROM (
         SELECT *, row_number() OVER (PARTITION BY scholar_id ORDER BY pub_pos, pub_id) AS rn
         FROM pub_stubs WHERE scholar_id IN (SELECT scholar_id FROM ok)) s WHERE rn <= 100)
SELECT query, hit_rank, scholar_id, NULL::VARCHAR AS pub_id, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT NULL, NULL, scholar_id, pub_id, 'publication_not_found' FROM st
WHERE pub_id NOT IN (SELECT pub_id FROM publications)
"""


MATCH_VENUE_SQL = f"""
WITH j AS (SELECT coalesce(bib.journal, '') AS journal, count(*) AS n_papers FROM {_CUR_PUB} GROUP BY 1),
p AS (SELECT j.journal, j.n_papers, lower(t.target) AS a, lower(j.journal) AS b FROM j CROSS JOIN targets t),
o AS (SELECT journal, a, b, a AS s, b AS l FROM p WHERE length(a) <= length(b) AND length(a) > 0
      UNION ALL
      SELECT journal, a, b, b AS s, a AS l FROM p WHERE length(b) <= length(a) AND length(b) > 0),
w AS (SELECT journal, a, b, s, substr(l, i + 1, length(s)) AS win
      FROM (SELECT *, unnest(range(0, length(l) - length(s) + 1)) AS i FROM o)
      UNION ALL
      SELECT journal, a, b, s, substr(l, 1, k) FROM (SELECT *, unnest(range(1, length(s))) AS k FROM o)
      UNION ALL
      SELECT journal, a, b, s, substr(l, length(l) - k + 1, k) FROM (SELECT *, unnest(range(1, length(s))) AS k FROM o)),
ws AS (SELECT journal, a, max({RATIO('s', 'win')}) AS score FROM w GROUP BY 1, 2),
ps AS (SELECT p.journal, p.n_papers,
              CASE WHEN length(p.a) = 0 AND length(p.b) = 0 THEN 100.0
                   WHEN length(p.a) = 0 OR length(p.b) = 0 THEN 0.0
                   ELSE ws.score END AS score
       FROM p LEFT JOIN ws ON ws.journal = p.journal AND ws.a = p.a)
SELECT journal, max(score) AS best_score, max(score) > 75 AS venue_match, n_papers
FROM ps GROUP BY journal, n_papers
"""


# ---------------------------------------------------------------------------
# Token-set author scores.  DuckDB's levenshtein counts bytes, so every
# non-ASCII character of the compared names is first mapped, one to one, to
# an ASCII control code that is neither white space nor the LCS pad (codes
# 2-8 and 14-27); tokens are sorted before the mapping, so the token order
# stays that of code points.  More than 21 distinct non-ASCII characters
# raise an error instead of giving wrong scores.


def _char_map(strings_sql: str) -> str:
    return f"""cm AS (
  SELECT coalesce(array_to_string(list(ch ORDER BY ch), ''), '') AS src,
         coalesce(array_to_string(list(chr(CAST(CASE WHEN rn <= 7 THEN rn + 1 ELSE rn + 6 END AS INTEGER)) ORDER BY ch), ''), '') AS dst,
         CASE WHEN count(*) > 21 THEN error('too many distinct non-ASCII characters') END AS guard
  FROM (SELECT ch, row_number() OVER (ORDER BY ch) AS rn
        FROM (SELECT DISTINCT unnest(string_split(x, '')) AS ch FROM ({strings_sql}))
        WHERE ord(ch) > 127))"""


def _token_set_ctes(pairs: str) -> str:
    """CTEs scoring every row of ``pairs`` (columns k, a, b: a key, the
    lower-cased owner and piece) into ``ts(k, score)``."""
    def toks(v: str) -> str:
        return f"list_distinct(list_filter(string_split_regex({v}, '{_WS}+'), lambda t: t <> ''))"

    return f"""
tk AS (SELECT k, {toks('a')} AS ta, {toks('b')} AS tb FROM ({pairs})),
tl AS (SELECT k, ta, tb,
              list_sort(list_intersect(ta, tb)) AS sh,
              list_sort(list_filter(ta, lambda e: NOT list_contains(tb, e))) AS oa,
              list_sort(list_filter(tb, lambda e: NOT list_contains(ta, e))) AS ob FROM tk),
tj AS (SELECT k, len(ta) = 0 OR len(tb) = 0 AS empty,
              translate(array_to_string(sh, ' '), cm.src, cm.dst) AS s,
              translate(array_to_string(list_concat(sh, oa), ' '), cm.src, cm.dst) AS x,
              translate(array_to_string(list_concat(sh, ob), ' '), cm.src, cm.dst) AS y
       FROM tl CROSS JOIN cm),
ts AS (SELECT k, CASE WHEN empty THEN 0.0
                      ELSE greatest({RATIO('x', 'y')}, {RATIO('s', 'x')}, {RATIO('s', 'y')}) END AS score
       FROM tj)"""


_OWNER_PAPERS = f"""
SELECT p.scholar_id, p.pub_id, lower(coalesce(c.name, '')) AS owner, {PIECES('p.bib.author')} AS pieces
FROM {_CUR_PUB} p JOIN {_CUR_PROF} c ON c.scholar_id = p.scholar_id
"""


def _scored_papers(papers_sql: str) -> str:
    """CTEs giving ``sp(pub_id, best_score, closest)`` for papers with
    columns pub_id, owner (lower-cased) and pieces."""
    pieces = f"SELECT pub_id, owner, unnest(pieces) AS piece, unnest(generate_series(1, len(pieces))) AS pos FROM ({papers_sql})"
    names = f"SELECT owner AS x FROM ({papers_sql}) UNION ALL SELECT lower(piece) FROM ({pieces})"
    pairs = f"SELECT pub_id || chr(0) || pos AS k, owner AS a, lower(piece) AS b FROM ({pieces})"
    return f"""{_char_map(names)},
{_token_set_ctes(pairs)},
pc AS (SELECT pe.pub_id, pe.pos, pe.piece, ts.score FROM ({pieces}) pe JOIN ts ON ts.k = pe.pub_id || chr(0) || pe.pos),
sp AS (SELECT pub_id, max(score) AS best_score, arg_min(piece, (-score, pos)) AS closest FROM pc GROUP BY pub_id)"""


VERIFY_AUTHORSHIP_SQL = f"""
WITH op AS ({_OWNER_PAPERS}),
{_scored_papers('SELECT * FROM op')}
SELECT op.scholar_id, op.pub_id, len(op.pieces)::INTEGER AS n_authors,
       coalesce(sp.best_score, 0.0) AS best_score, coalesce(sp.best_score, 0.0) >= 80 AS name_match
FROM op LEFT JOIN sp USING (pub_id)
"""


def _venue_flags() -> str:
    """``vf(journal, venue_ok)``: partial score of each journal > 75."""
    return f"vf AS (SELECT journal, venue_match AS venue_ok FROM ({MATCH_VENUE_SQL}))"


def _digits_int(expr: str) -> str:
    s = STRIP(expr)
    return f"(CASE WHEN regexp_matches({s}, '^[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END)"


def _title_key(expr: str) -> str:
    return f"regexp_replace({STRIP(f'lower({expr})')}, '{_WS}+', ' ', 'g')"


_ENRICHED = f"""
rec AS (SELECT tk, yk, arg_max(struct_pack(record_id := record_id, authors := authors),
                              struct_pack(n := len(authors), r := -record_id)) AS r
        FROM (SELECT {_title_key('title')} AS tk, year AS yk, record_id, authors FROM biblio_records)
        GROUP BY tk, yk),
en AS (SELECT p.scholar_id, p.pub_id, r.r.record_id AS record_id,
              CAST(len(r.r.authors) AS INTEGER) AS n_record_authors,
              CASE WHEN r.r IS NOT NULL AND len(r.r.authors) > len({PIECES('p.bib.author')})
                   THEN r.r.authors ELSE {PIECES('p.bib.author')} END AS pieces
       FROM {_CUR_PUB} p
       LEFT JOIN rec r ON r.tk = {_title_key('p.bib.title')} AND r.yk = {_digits_int('p.bib.year')})"""

def _name_tokens(expr: str) -> str:
    key = NAME_KEY(expr)
    return f"(CASE WHEN {key} = '' THEN []::VARCHAR[] ELSE string_split({key}, ' ') END)"


def _variant(o: str, p: str) -> str:
    """Both key token lists have two or more tokens, equal last tokens, and
    equal first tokens or a single-letter initial of the other's first."""
    return (
        f"(len({o}) >= 2 AND len({p}) >= 2 AND {o}[-1] = {p}[-1] AND "
        f"({o}[1] = {p}[1] OR (length({p}[1]) = 1 AND {p}[1] = left({o}[1], 1)) "
        f"OR (length({o}[1]) = 1 AND {o}[1] = left({p}[1], 1))))"
    )


def _audit_sql(
    population: str,
    cap: int | None,
    name_only: bool = False,
    variants: bool = False,
    enriched: bool = False,
    year_range: tuple[int, int] | None = None,
) -> str:
    """Report rows of an audit over ``population`` (a CTE body giving
    scholar_id, name, affiliation, email), the first ``cap`` stubs each.
    ``variants`` also accepts an initial-and-surname variant of the owner;
    ``enriched`` takes the fuller author list of the second source;
    ``year_range`` keeps papers whose year is in it or not a number, and
    labels years as normalised text."""
    rn = "row_number() OVER (PARTITION BY s.scholar_id ORDER BY s.pub_pos, s.pub_id)"
    capped = f"WHERE rn <= {cap}" if cap is not None else ""
    ok = "name_ok" if name_only else "name_ok AND venue_ok"
    pieces = "en.pieces" if enriched else PIECES("p.bib.author")
    en_join = "JOIN en ON en.pub_id = st.pub_id" if enriched else ""
    en_cte = f"{_ENRICHED}," if enriched else ""
    name_ok = "coalesce(sp.best_score, 0.0) >= 80"
    var_cte = ""
    var_join = ""
    if variants:
        var_cte = f"""pv AS (SELECT pub_id, bool_or({_variant('o', 'pt')}) AS v
       FROM (SELECT pub_id, {_name_tokens('owner_name')} AS o, {_name_tokens('unnest(pieces)')} AS pt
             FROM pr WHERE owner_name IS NOT NULL)
       GROUP BY pub_id),"""
        var_join = "LEFT JOIN pv ON pv.pub_id = pr.pub_id"
        name_ok = f"({name_ok} OR coalesce(pv.v, false))"
    year_filter = ""
    year = "coalesce(bib.year, '')"
    if year_range is not None:
        y = INT_TEXT("p.bib.year")
        year_filter = f"WHERE {y} IS NULL OR {y} BETWEEN {year_range[0]} AND {year_range[1]}"
        yy = INT_TEXT("bib.year")
        year = (
            f"CASE WHEN bib.year IS NULL OR bib.year = '' THEN 'Tidak Diketahui' "
            f"WHEN {yy} IS NOT NULL THEN CAST({yy} AS VARCHAR) ELSE {STRIP('bib.year')} END"
        )
    return f"""
{en_cte}
pop AS ({population}),
st AS (SELECT * FROM (SELECT s.*, {rn} AS rn FROM pub_stubs s WHERE s.scholar_id IN (SELECT scholar_id FROM pop)) {capped}),
pr AS (SELECT st.scholar_id, st.pub_pos, st.pub_id, pop.name AS owner_name, pop.affiliation, pop.email, p.bib,
              lower(coalesce(pop.name, '')) AS owner, {pieces} AS pieces
       FROM st JOIN pop ON pop.scholar_id = st.scholar_id JOIN {_CUR_PUB} p ON p.pub_id = st.pub_id {en_join}
       {year_filter}),
{_scored_papers('SELECT * FROM pr')},
{_venue_flags()},
{var_cte}
jr AS (SELECT pr.*, {name_ok} AS name_ok, coalesce(vf.venue_ok, false) AS venue_ok,
              coalesce(sp.best_score, 0.0) AS best_score, sp.closest
       FROM pr LEFT JOIN sp ON sp.pub_id = pr.pub_id
       LEFT JOIN vf ON vf.journal = coalesce(pr.bib.journal, '') {var_join}),
rep AS (SELECT scholar_id, pub_pos, pub_id, coalesce(owner_name, '') AS name, coalesce(affiliation, '') AS affiliation,
               coalesce(email, '') AS email, coalesce(bib.title, 'No Title') AS title,
               array_to_string(pieces, ', ') AS authors, {year} AS year,
               coalesce(bib.journal, '') AS journal,
               CASE WHEN name_ok THEN 'YA' ELSE 'TIDAK' END AS name_match,
               CASE WHEN venue_ok THEN 'YA' ELSE 'TIDAK' END AS venue_match,
               CASE WHEN {ok} THEN 'VALID' ELSE 'MERAGUKAN' END AS status,
               best_score, closest
        FROM jr)"""


_REPORT_COLS = "scholar_id, pub_pos, pub_id, name, affiliation, email, title, authors, year, journal, name_match, venue_match, status"

_SEARCHED_POP = f"""SELECT c.scholar_id, c.name, c.affiliation, c.email FROM c
  WHERE c.scholar_id IN (SELECT scholar_id FROM r WHERE reason IS NULL)"""

_FULL_POP = f"""SELECT c.scholar_id, c.name, c.affiliation, c.email FROM c
  LEFT JOIN m ON m.affiliation = coalesce(c.affiliation, '')
  WHERE c.name IS NOT NULL
    AND {STRIP('lower(c.name)')} NOT IN (SELECT name_key FROM ex)
    AND coalesce(m.passes, false)
    AND NOT contains(lower(coalesce(c.email, '')), 'student.uin-tirtakencana.ac.example')"""

AUDIT_WITH_EXCLUSIONS_SQL = f"WITH {_SCREENED}, {_audit_sql(_SEARCHED_POP, 100)} SELECT {_REPORT_COLS} FROM rep"
AUDIT_NAME_ONLY_SQL = f"WITH {_SCREENED}, {_audit_sql(_SEARCHED_POP, 100, name_only=True)} SELECT {_REPORT_COLS} FROM rep"
AUDIT_ALL_PROFILES_SQL = f"WITH {_SCREENED}, {_audit_sql(_FULL_POP, None)} SELECT {_REPORT_COLS} FROM rep"

ANOMALY_REPORT_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_SEARCHED_POP, 100)}
SELECT scholar_id, pub_id, name, title, year, journal, best_score, closest AS closest_author
FROM rep WHERE name_match = 'TIDAK'
"""

AUDIT_SUMMARY_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_SEARCHED_POP, 100)}
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'VALID') AS valid,
       count(*) FILTER (WHERE status = 'MERAGUKAN') AS doubtful,
       (SELECT count(DISTINCT scholar_id) FROM r WHERE reason IS NULL) AS profiles
FROM rep
"""

PROFILE_MATCH_RATES_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_SEARCHED_POP, 100)}
SELECT scholar_id, count(*) AS total, count(*) FILTER (WHERE name_match = 'YA') AS matched,
       count(*) - count(*) FILTER (WHERE name_match = 'YA') AS unmatched,
       100.0 * count(*) FILTER (WHERE name_match = 'YA') / count(*) AS matched_pct
FROM rep GROUP BY scholar_id
"""

DOUBTFUL_BY_YEAR_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_FULL_POP, None)}
SELECT {INT_TEXT('year')} AS year_int, count(*) AS total,
       count(*) FILTER (WHERE status = 'VALID') AS valid,
       count(*) FILTER (WHERE status = 'MERAGUKAN') AS doubtful,
       100.0 * count(*) FILTER (WHERE status = 'MERAGUKAN') / count(*) AS doubtful_pct
FROM rep GROUP BY 1
"""

DOUBTFUL_BY_VENUE_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_FULL_POP, None)},
v AS (SELECT {STRIP('lower(journal)')} AS venue, count(*) AS papers,
             count(*) FILTER (WHERE status = 'MERAGUKAN') AS doubtful FROM rep GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY doubtful DESC, venue) AS INTEGER) AS rank, venue, papers, doubtful,
       100.0 * doubtful / papers AS doubtful_pct
FROM v ORDER BY doubtful DESC, venue LIMIT 50
"""

TOP_DOUBTFUL_PROFILES_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_FULL_POP, None)},
v AS (SELECT scholar_id, any_value(name) AS name, count(*) FILTER (WHERE status = 'MERAGUKAN') AS doubtful,
             count(*) AS total FROM rep GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY doubtful DESC, doubtful / total DESC, scholar_id) AS INTEGER) AS rank,
       scholar_id, name, doubtful, total
FROM v ORDER BY doubtful DESC, doubtful / total DESC, scholar_id LIMIT 20
"""

_LATEST_REVIEW = f"""lr AS (SELECT scholar_id, pub_id, {STRIP('lower(arg_max(verdict, (reviewed_at, review_id)))')} AS verdict,
               max(reviewed_at) AS reviewed_at FROM reviews GROUP BY 1, 2)"""

MERGE_REVIEW_VERDICTS_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_FULL_POP, None)}, {_LATEST_REVIEW}
SELECT rep.scholar_id, rep.pub_id, rep.status, rep.name_match, rep.venue_match, lr.verdict, lr.reviewed_at,
       CASE WHEN lr.verdict = 'own' THEN rep.status = 'VALID'
            WHEN lr.verdict = 'foreign' THEN rep.status = 'MERAGUKAN' END AS agrees
FROM rep LEFT JOIN lr ON lr.scholar_id = rep.scholar_id AND lr.pub_id = rep.pub_id
"""

FINALIZE_AUDIT_REPORT_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_FULL_POP, None)}, {_LATEST_REVIEW}
SELECT rep.scholar_id, rep.pub_id, rep.title, rep.status AS audit_status, lr.verdict, lr.reviewed_at,
       CASE lr.verdict WHEN 'own' THEN 'VALID' WHEN 'foreign' THEN 'MERAGUKAN' ELSE rep.status END AS status
FROM rep LEFT JOIN lr ON lr.scholar_id = rep.scholar_id AND lr.pub_id = rep.pub_id
"""

BUILD_WORK_REGISTER_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_FULL_POP, None)},
own AS (SELECT rep.scholar_id, p.bib.title AS title, {_title_key('p.bib.title')} AS title_key,
               coalesce({STRIP('p.bib.year')}, '') AS year_key, p.num_citations,
               EXISTS (SELECT 1 FROM keywords k WHERE contains(lower(p.bib.title), k.keyword)) AS sdg
        FROM rep JOIN {_CUR_PUB} p ON p.pub_id = rep.pub_id
        WHERE rep.name_match = 'YA' AND {STRIP('p.bib.title')} <> ''),
w AS (SELECT title_key, year_key, min(title) AS title, list_sort(list(DISTINCT scholar_id)) AS scholar_ids,
             count(*) AS n_papers, max(num_citations) AS citations, bool_or(sdg) AS sdg
      FROM own GROUP BY 1, 2),
b AS (SELECT {_title_key('title')} AS tk, year AS yk, min(doi) AS doi FROM biblio_records GROUP BY 1, 2)
SELECT title_key, year_key, title, scholar_ids, n_papers, citations, b.doi, sdg
FROM w LEFT JOIN b ON b.tk = w.title_key AND b.yk = {_digits_int('w.year_key')}
"""

REPORT_INSTITUTION_OUTPUT_SQL = f"""
WITH w AS (SELECT title_key || chr(0) || year_key AS work, {INT_TEXT('year_key')} AS y, scholar_ids,
                  coalesce(citations, 0) AS cites, sdg FROM ({BUILD_WORK_REGISTER_SQL})),
home AS (SELECT c.scholar_id, m.best_target AS institution
         FROM {_CUR_PROF} c JOIN ({MATCH_AFFILIATION_SQL}) m ON m.affiliation = coalesce(c.affiliation, '')),
o AS (SELECT w.work, w.y, w.cites, w.sdg, u.scholar_id, home.institution
      FROM w JOIN (SELECT work, unnest(scholar_ids) AS scholar_id FROM w) u ON u.work = w.work
      JOIN home ON home.scholar_id = u.scholar_id),
l AS (SELECT 'year' AS level, institution, y AS year, work, cites, sdg, scholar_id FROM o
      UNION ALL SELECT 'institution', institution, NULL, work, cites, sdg, scholar_id FROM o
      UNION ALL SELECT 'all', NULL, NULL, work, cites, sdg, scholar_id FROM o),
d AS (SELECT DISTINCT level, institution, year, work, cites, sdg FROM l),
k AS (SELECT *, row_number() OVER (PARTITION BY level, institution, year ORDER BY cites DESC) AS rn FROM d),
s AS (SELECT level, institution, year, count(*) AS works, count(*) FILTER (WHERE sdg) AS sdg_works,
             sum(cites)::BIGINT AS citations, count(*) FILTER (WHERE cites >= rn) AS h_index FROM k GROUP BY 1, 2, 3),
r AS (SELECT level, institution, year, count(DISTINCT scholar_id) AS researchers FROM l GROUP BY 1, 2, 3)
SELECT s.level, s.institution, s.year, s.works, s.sdg_works, r.researchers, s.citations, s.h_index
FROM s JOIN r ON r.level = s.level AND r.institution IS NOT DISTINCT FROM s.institution AND r.year IS NOT DISTINCT FROM s.year
UNION ALL SELECT 'all', NULL, NULL, 0, 0, 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM s)
"""

FIND_UNLISTED_WORKS_SQL = f"""
WITH n AS ({NORMALIZE_PERSON_NAMES_SQL}),
staff AS (SELECT c.scholar_id, n.name_key FROM {_CUR_PROF} c
          JOIN ({MATCH_AFFILIATION_SQL}) m ON m.affiliation = coalesce(c.affiliation, '')
          JOIN n ON n.scholar_id = c.scholar_id
          WHERE m.passes AND contains(n.name_key, ' ')
            AND NOT contains(lower(coalesce(c.email, '')), 'student.uin-tirtakencana.ac.example')),
a AS (SELECT {_title_key('title')} AS tk, year, doi, unnest(authors) AS author FROM biblio_records),
b AS (SELECT tk, year, doi, {NAME_KEY('author')} AS name_key FROM a WHERE tk <> ''),
held AS (SELECT DISTINCT s.scholar_id, {_title_key('p.bib.title')} AS tk
         FROM pub_stubs s JOIN {_CUR_PUB} p ON p.pub_id = s.pub_id WHERE p.bib.title IS NOT NULL)
SELECT staff.scholar_id, b.tk AS title_key, min(b.year) AS year, min(b.doi) AS doi,
       (SELECT count(*) FROM n WHERE n.name_key = staff.name_key) AS n_namesakes
FROM b JOIN staff ON staff.name_key = b.name_key LEFT JOIN held ON held.scholar_id = staff.scholar_id AND held.tk = b.tk
WHERE held.tk IS NULL
GROUP BY staff.scholar_id, b.tk, staff.name_key
"""

CORRECTED_PROFILE_METRICS_SQL = f"""
WITH l AS (SELECT s.scholar_id, p.pub_id, lower(coalesce(c.name, '')) AS owner, {PIECES('p.bib.author')} AS pieces,
                  nullif({_title_key('p.bib.title')}, '') AS tk, coalesce(p.num_citations, 0) AS cites
           FROM pub_stubs s JOIN {_CUR_PUB} p ON p.pub_id = s.pub_id JOIN {_CUR_PROF} c ON c.scholar_id = s.scholar_id),
{_LATEST_REVIEW},
{_scored_papers('SELECT pub_id, owner, pieces FROM l')},
o AS (SELECT l.*, CASE lr.verdict WHEN 'own' THEN true WHEN 'foreign' THEN false
                  ELSE coalesce(sp.best_score, 0.0) >= 80 END AS own
      FROM l LEFT JOIN lr ON lr.scholar_id = l.scholar_id AND lr.pub_id = l.pub_id LEFT JOIN sp ON sp.pub_id = l.pub_id),
k AS (SELECT scholar_id, max(cites) AS cites FROM o WHERE own GROUP BY scholar_id, coalesce('t' || tk, 'p' || pub_id)),
a1 AS (SELECT *, row_number() OVER (PARTITION BY scholar_id ORDER BY cites DESC) AS rn FROM o),
k1 AS (SELECT *, row_number() OVER (PARTITION BY scholar_id ORDER BY cites DESC) AS rn FROM k),
a2 AS (SELECT scholar_id, count(*) AS papers, sum(cites)::BIGINT AS citations,
              count(*) FILTER (WHERE cites >= rn) AS h_index FROM a1 GROUP BY 1),
k2 AS (SELECT scholar_id, count(*) AS papers, sum(cites)::BIGINT AS citations,
              count(*) FILTER (WHERE cites >= rn) AS h_index FROM k1 GROUP BY 1)
SELECT a2.scholar_id, a2.papers, a2.citations, a2.h_index, coalesce(k2.papers, 0) AS own_papers,
       coalesce(k2.citations, 0) AS own_citations, coalesce(k2.h_index, 0) AS own_h_index
FROM a2 LEFT JOIN k2 ON k2.scholar_id = a2.scholar_id
"""

FIND_PAPER_OWNERS_SQL = f"""
WITH v AS ({VERIFY_AUTHORSHIP_SQL}),
n AS ({NORMALIZE_PERSON_NAMES_SQL}),
p AS (SELECT pub_id, scholar_id, {_title_key('bib.title')} AS tk, coalesce({STRIP('bib.year')}, '') AS yk,
             {PIECES('bib.author')} AS pieces FROM {_CUR_PUB}),
u AS (SELECT pub_id, scholar_id, tk, yk, unnest(pieces) AS piece FROM p
      WHERE pub_id IN (SELECT pub_id FROM v WHERE NOT name_match)),
m AS (SELECT DISTINCT pub_id, scholar_id, tk, yk, {NAME_KEY('piece')} AS name_key FROM u)
SELECT m.pub_id, m.scholar_id, n.scholar_id AS owner_id,
       (SELECT count(*) FROM n x WHERE x.name_key = m.name_key) AS n_namesakes,
       coalesce(m.tk <> '', false)
         AND (n.scholar_id, m.tk, m.yk) IN (SELECT (scholar_id, tk, yk) FROM p WHERE tk IS NOT NULL) AS already_listed
FROM m JOIN n ON n.name_key = m.name_key AND n.scholar_id <> m.scholar_id
WHERE contains(m.name_key, ' ')
"""

_ROSTER_NAMES = f"""
SELECT DISTINCT e.scholar_id || chr(0) || e.name AS k, coalesce({NAME_KEY('c.name')}, '') AS a, {NAME_KEY('e.name')} AS b
FROM ({ROSTER_FROM_URLS_SQL}) e JOIN {_CUR_PROF} c ON c.scholar_id = e.scholar_id WHERE e.name <> ''
"""

RECONCILE_ROSTER_SQL = f"""
WITH e AS (SELECT scholar_id, count(*) AS roster_rows FROM ({ROSTER_FROM_URLS_SQL}) WHERE scholar_id <> '' GROUP BY 1),
pn AS ({_ROSTER_NAMES}),
{_char_map('SELECT a AS x FROM pn UNION ALL SELECT b FROM pn')},
{_token_set_ctes('SELECT * FROM pn')},
best AS (SELECT split_part(k, chr(0), 1) AS scholar_id, max(score) AS score FROM ts GROUP BY 1),
c AS (SELECT p.scholar_id, m.passes,
             contains(lower(coalesce(p.email, '')), 'student.uin-tirtakencana.ac.example') AS student
      FROM {_CUR_PROF} p JOIN ({MATCH_AFFILIATION_SQL}) m ON m.affiliation = coalesce(p.affiliation, ''))
SELECT coalesce(e.scholar_id, c.scholar_id) AS scholar_id, coalesce(e.roster_rows, 0) AS roster_rows,
       CASE WHEN e.scholar_id IS NULL THEN 'not_on_roster' WHEN c.scholar_id IS NULL THEN 'profile_not_found'
            WHEN NOT c.passes THEN 'affiliation_mismatch' WHEN c.student THEN 'student_email'
            WHEN best.score < 80 THEN 'name_mismatch' ELSE 'ok' END AS finding
FROM e FULL JOIN c ON c.scholar_id = e.scholar_id LEFT JOIN best ON best.scholar_id = e.scholar_id
WHERE e.scholar_id IS NOT NULL OR (c.passes AND NOT c.student)
"""

FLAG_PRECISION_SQL = f"""
SELECT name_match, venue_match, count(*) AS reviewed, count(*) FILTER (WHERE verdict = 'foreign') AS "foreign",
       100.0 * count(*) FILTER (WHERE verdict = 'foreign') / count(*) AS foreign_pct
FROM ({MERGE_REVIEW_VERDICTS_SQL}) WHERE verdict IN ('own', 'foreign') GROUP BY 1, 2
"""

REVIEW_QUEUE_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_FULL_POP, None)}
SELECT rep.scholar_id, rep.pub_id, rep.title, rep.name_match, rep.venue_match,
       coalesce(p.num_citations, 0) AS priority
FROM rep LEFT JOIN {_CUR_PUB} p ON p.pub_id = rep.pub_id
WHERE rep.status = 'MERAGUKAN'
  AND NOT EXISTS (SELECT 1 FROM reviews v WHERE v.scholar_id = rep.scholar_id AND v.pub_id = rep.pub_id)
"""


ENRICH_AUTHOR_LISTS_SQL = f"""
WITH {_ENRICHED}
SELECT scholar_id, pub_id, record_id, n_record_authors, array_to_string(pieces, ', ') AS authors FROM en
"""


MATCH_NAME_VARIANTS_SQL = f"""
WITH op AS (SELECT p.scholar_id, p.pub_id, c.name, {PIECES('p.bib.author')} AS pieces
            FROM {_CUR_PUB} p JOIN {_CUR_PROF} c ON c.scholar_id = p.scholar_id),
ot AS (SELECT *, {_name_tokens('name')} AS o FROM op),
pv AS (SELECT pub_id, bool_or({_variant('o', 'pt')}) AS v
       FROM (SELECT pub_id, o, {_name_tokens('unnest(pieces)')} AS pt FROM ot WHERE name IS NOT NULL)
       GROUP BY pub_id)
SELECT ot.scholar_id, ot.pub_id, coalesce(pv.v, false) AS variant_match FROM ot LEFT JOIN pv USING (pub_id)
"""

LEARN_AUTHOR_THRESHOLD_SQL = f"""
WITH va AS ({VERIFY_AUTHORSHIP_SQL}), {_LATEST_REVIEW},
lab AS (SELECT va.best_score, lr.verdict FROM va JOIN lr ON lr.scholar_id = va.scholar_id AND lr.pub_id = va.pub_id
        WHERE lr.verdict IN ('own', 'foreign')),
acc AS (SELECT t.t AS threshold,
               avg(CASE WHEN (lab.best_score >= t.t) = (lab.verdict = 'own') THEN 1.0 ELSE 0.0 END) AS accuracy,
               count(*) AS n_labelled
        FROM range(0, 101) t(t) CROSS JOIN lab GROUP BY t.t)
SELECT CAST(threshold AS INTEGER) AS threshold, accuracy, n_labelled FROM acc
ORDER BY accuracy DESC, threshold LIMIT 1
"""


def _audit_recent_sql() -> str:
    """The 2022-2025 audit: first 5 hits per target, no exclusion list,
    normalised year labels."""
    screened = _SCREENED.replace("WHERE rn <= 1000", "WHERE true").replace(
        "             WHEN c.name IS NULL THEN 'missing_name'\n", ""
    ).replace(
        f"             WHEN {STRIP('lower(c.name)')} IN (SELECT name_key FROM ex) THEN 'excluded_name'\n", ""
    )
    body = _audit_sql(_SEARCHED_POP, None, year_range=(2022, 2025))
    return f"WITH {screened}, {body} SELECT {_REPORT_COLS} FROM rep"


AUDIT_RECENT_YEARS_SQL = _audit_recent_sql()

STREAM_DOUBTFUL_BY_DAY_SQL = f"""
WITH {_SCREENED}, {_audit_sql(_FULL_POP, None)}
SELECT CAST(timezone('UTC', p.fetched_at) AS DATE) AS day, rep.status, count(*) AS n_papers
FROM rep JOIN {_CUR_PUB} p ON p.pub_id = rep.pub_id GROUP BY 1, 2
"""


AUDIT_WITH_NAME_VARIANTS_SQL = f"WITH {_SCREENED}, {_audit_sql(_SEARCHED_POP, 100, variants=True)} SELECT {_REPORT_COLS} FROM rep"
AUDIT_WITH_ENRICHED_AUTHORS_SQL = f"WITH {_SCREENED}, {_audit_sql(_SEARCHED_POP, 100, enriched=True)} SELECT {_REPORT_COLS} FROM rep"


_CANDIDATES = f"""
h AS (SELECT query, hit_rank, scholar_id FROM (
        SELECT *, row_number() OVER (PARTITION BY query ORDER BY hit_rank) AS rn
        FROM search_hits WHERE query IN (SELECT target FROM targets)) WHERE rn <= 1000),
sc AS (SELECT h.query, h.hit_rank, h.scholar_id, c.name, c.affiliation, c.email
       FROM h JOIN {_CUR_PROF} c ON c.scholar_id = h.scholar_id)"""

SEARCH_CANDIDATES_SQL = f"WITH {_CANDIDATES} SELECT * FROM sc"

PROJECT_CANDIDATES_SQL = f"""
WITH {_CANDIDATES}
SELECT query, hit_rank, scholar_id, name, lower(coalesce(affiliation, '')) AS affiliation,
       lower(coalesce(email, '')) AS email FROM sc
"""

DROP_STUDENT_EMAILS_SQL = f"""
SELECT * FROM ({PROJECT_CANDIDATES_SQL}) WHERE NOT contains(email, 'student.uin-tirtakencana.ac.example')
"""

EXCLUDE_NAMES_SQL = f"""
WITH {_CANDIDATES}
SELECT * FROM sc WHERE name IS NOT NULL AND {STRIP('lower(name)')} NOT IN (SELECT name_key FROM ({LOAD_EXCLUSIONS_SQL}))
"""

UNION_CANDIDATES_SQL = "SELECT query, hit_rank, scholar_id FROM search_hits WHERE query IN (SELECT target FROM targets)"

CAP_CANDIDATES_SQL = """
SELECT query, hit_rank, scholar_id FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY hit_rank) AS rn
  FROM search_hits WHERE query IN (SELECT target FROM targets)) WHERE rn <= 1000
"""

CAP_PUBLICATIONS_SQL = f"""
WITH {_SCREENED}
SELECT scholar_id, pub_pos, pub_id FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.scholar_id ORDER BY s.pub_pos, s.pub_id) AS rn
  FROM pub_stubs s WHERE s.scholar_id IN (SELECT scholar_id FROM r WHERE reason IS NULL)) WHERE rn <= 100
"""

BEST_AFFILIATION_SCORE_SQL = f"SELECT affiliation, best_score FROM ({MATCH_AFFILIATION_SQL})"
COUNT_VALID_PROFILES_SQL = f"SELECT count(*) AS profiles FROM ({SCREEN_CANDIDATES_SQL})"

LOOKUP_PROFILES_SQL = f"""
SELECT c.scholar_id, c.name, c.affiliation, c.email
FROM ({LOAD_ROSTER_SQL}) r JOIN {_CUR_PROF} c ON c.scholar_id = r.scholar_id
"""

ATTACH_PUBLICATIONS_SQL = f"""
SELECT s.pub_id, s.scholar_id, s.pub_pos, p.bib, p.num_citations
FROM pub_stubs s JOIN {_CUR_PUB} p ON p.pub_id = s.pub_id
"""

PROJECT_PUBLICATIONS_SQL = f"""
SELECT scholar_id, pub_id, coalesce(bib.title, 'No Title') AS title, coalesce(bib.author, '') AS author,
       coalesce(bib.year, '') AS year, coalesce(bib.journal, '') AS journal
FROM {_CUR_PUB}
"""

FILTER_YEAR_RANGE_SQL = f"""
SELECT scholar_id, pub_id, bib.year AS year FROM {_CUR_PUB}
WHERE {INT_TEXT('bib.year')} IS NULL OR {INT_TEXT('bib.year')} BETWEEN 2022 AND 2025
"""

FILTER_YEAR_EQUALS_SQL = f"""
SELECT scholar_id, pub_id, bib.pub_year AS pub_year FROM {_CUR_PUB} WHERE {INT_TEXT('bib.pub_year')} = 2024
"""

FILTER_SDG_TITLES_SQL = f"""
SELECT p.scholar_id, p.pub_id, p.bib.title AS title FROM {_CUR_PUB} p
WHERE EXISTS (SELECT 1 FROM keywords k WHERE position(k.keyword IN lower(p.bib.title)) > 0)
"""

NORMALIZE_YEAR_SQL = f"""
SELECT scholar_id, pub_id, bib.year AS year,
       CASE WHEN bib.year IS NULL OR bib.year = '' THEN 'Tidak Diketahui'
            WHEN {INT_TEXT('bib.year')} IS NOT NULL THEN CAST({INT_TEXT('bib.year')} AS VARCHAR)
            ELSE {STRIP('bib.year')} END AS year_label
FROM {_CUR_PUB}
"""

JOIN_AUTHORS_SQL = f"SELECT scholar_id, pub_id, array_to_string({PIECES('bib.author')}, ', ') AS authors FROM {_CUR_PUB}"

NORMALIZE_TEXT_SQL = f"""
SELECT scholar_id, {STRIP('lower(name)')} AS name_norm, {STRIP('lower(affiliation)')} AS affiliation_norm FROM {_CUR_PROF}
"""

BUILD_SEARCH_URL_SQL = f"""
SELECT scholar_id, pub_id, 'https://scholar.google.com/scholar?oi=bibs&hl=en&q=' || replace(bib.title, ' ', '+') AS scholar_url
FROM {_CUR_PUB} WHERE bib.title IS NOT NULL
"""

CLASSIFY_STATUS_SQL = f"SELECT scholar_id, pub_id, name_match, venue_match, status FROM ({AUDIT_WITH_EXCLUSIONS_SQL})"

WRITE_AUDIT_REPORT_SQL = f"""
SELECT scholar_id AS "ID Scholar", name AS "Nama", affiliation AS "Afiliasi Profil", email AS "Email",
       title AS "Judul Publikasi", authors AS "Penulis", year AS "Tahun", journal AS "Journal/Conference",
       name_match AS "Kesesuaian Nama", venue_match AS "Kesesuaian Afiliasi", status AS "Status"
FROM ({AUDIT_WITH_EXCLUSIONS_SQL})
"""

WRITE_SDG_REPORT_SQL = f"""
SELECT author AS "Author", title AS "Title", year AS "Year", citations AS "Citations",
       affiliation AS "Affiliation", scholar_url AS "Scholar URL"
FROM ({SDG_PUBLICATIONS_SQL})
"""


ALL: dict[str, str] = {
    "current_profiles": CURRENT_PROFILES_SQL,
    "current_publications": CURRENT_PUBLICATIONS_SQL,
    "author_mentions": AUTHOR_MENTIONS_SQL,
    "year_field_conflicts": YEAR_FIELD_CONFLICTS_SQL,
    "citation_growth": CITATION_GROWTH_SQL,
    "profile_change_log": PROFILE_CHANGE_LOG_SQL,
    "detect_new_profiles": DETECT_NEW_PROFILES_SQL,
    "orphan_publications": ORPHAN_PUBLICATIONS_SQL,
    "fetch_coverage": FETCH_COVERAGE_SQL,
    "load_roster": LOAD_ROSTER_SQL,
    "roster_rejects": ROSTER_REJECTS_SQL,
    "roster_from_urls": ROSTER_FROM_URLS_SQL,
    "load_exclusions": LOAD_EXCLUSIONS_SQL,
    "unused_exclusions": UNUSED_EXCLUSIONS_SQL,
    "verify_email_domain": VERIFY_EMAIL_DOMAIN_SQL,
    "normalize_person_names": NORMALIZE_PERSON_NAMES_SQL,
    "name_collisions": NAME_COLLISIONS_SQL,
    "sdg_publications": SDG_PUBLICATIONS_SQL,
    "sdg_by_year_range": SDG_BY_YEAR_RANGE_SQL,
    "sdg_publication_count": SDG_PUBLICATION_COUNT_SQL,
    "sdg_rejects": SDG_REJECTS_SQL,
    "sdg_by_profile": SDG_BY_PROFILE_SQL,
    "sdg_title_keywords": SDG_TITLE_KEYWORDS_SQL,
    "sdg_keyword_counts": SDG_KEYWORD_COUNTS_SQL,
    "match_affiliation": MATCH_AFFILIATION_SQL,
    "screen_candidates": SCREEN_CANDIDATES_SQL,
    "screening_funnel": SCREENING_FUNNEL_SQL,
    "checked_publication_counts": CHECKED_PUBLICATION_COUNTS_SQL,
    "audit_rejects": AUDIT_REJECTS_SQL,
    "match_venue": MATCH_VENUE_SQL,
    "verify_authorship": VERIFY_AUTHORSHIP_SQL,
    "audit_with_exclusions": AUDIT_WITH_EXCLUSIONS_SQL,
    "audit_name_only": AUDIT_NAME_ONLY_SQL,
    "audit_all_profiles": AUDIT_ALL_PROFILES_SQL,
    "anomaly_report": ANOMALY_REPORT_SQL,
    "audit_summary": AUDIT_SUMMARY_SQL,
    "profile_match_rates": PROFILE_MATCH_RATES_SQL,
    "doubtful_by_year": DOUBTFUL_BY_YEAR_SQL,
    "doubtful_by_venue": DOUBTFUL_BY_VENUE_SQL,
    "top_doubtful_profiles": TOP_DOUBTFUL_PROFILES_SQL,
    "merge_review_verdicts": MERGE_REVIEW_VERDICTS_SQL,
    "finalize_audit_report": FINALIZE_AUDIT_REPORT_SQL,
    "build_work_register": BUILD_WORK_REGISTER_SQL,
    "report_institution_output": REPORT_INSTITUTION_OUTPUT_SQL,
    "find_unlisted_works": FIND_UNLISTED_WORKS_SQL,
    "corrected_profile_metrics": CORRECTED_PROFILE_METRICS_SQL,
    "find_paper_owners": FIND_PAPER_OWNERS_SQL,
    "reconcile_roster": RECONCILE_ROSTER_SQL,
    "flag_precision": FLAG_PRECISION_SQL,
    "review_queue": REVIEW_QUEUE_SQL,
    "enrich_author_lists": ENRICH_AUTHOR_LISTS_SQL,
    "match_name_variants": MATCH_NAME_VARIANTS_SQL,
    "learn_author_threshold": LEARN_AUTHOR_THRESHOLD_SQL,
    "audit_recent_years": AUDIT_RECENT_YEARS_SQL,
    "audit_with_name_variants": AUDIT_WITH_NAME_VARIANTS_SQL,
    "audit_with_enriched_authors": AUDIT_WITH_ENRICHED_AUTHORS_SQL,
    # Jobs whose result equals a batch job's by construction.
    "stream_current_profiles": CURRENT_PROFILES_SQL,
    "stream_audit_new_papers": AUDIT_WITH_EXCLUSIONS_SQL,
    "stream_sdg_screening": SDG_PUBLICATIONS_SQL,
    "stream_doubtful_by_day": STREAM_DOUBTFUL_BY_DAY_SQL,
    "resume_audit": AUDIT_WITH_EXCLUSIONS_SQL,
    "refresh_audit_report": AUDIT_ALL_PROFILES_SQL,
    # Single steps of the jobs.
    "scan_roster": LOAD_ROSTER_SQL,
    "scan_exclusions": LOAD_EXCLUSIONS_SQL,
    "search_candidates": SEARCH_CANDIDATES_SQL,
    "scan_profiles": "SELECT * FROM profiles",
    "scan_publications": "SELECT * FROM publications",
    "write_audit_report": WRITE_AUDIT_REPORT_SQL,
    "write_sdg_report": WRITE_SDG_REPORT_SQL,
    "project_candidates": PROJECT_CANDIDATES_SQL,
    "drop_student_emails": DROP_STUDENT_EMAILS_SQL,
    "filter_year_range": FILTER_YEAR_RANGE_SQL,
    "filter_year_equals": FILTER_YEAR_EQUALS_SQL,
    "filter_sdg_titles": FILTER_SDG_TITLES_SQL,
    "project_publications": PROJECT_PUBLICATIONS_SQL,
    "classify_status": CLASSIFY_STATUS_SQL,
    "flatten_publications": AUDIT_WITH_EXCLUSIONS_SQL,
    "project_sdg_report": SDG_PUBLICATIONS_SQL,
    "quarantine_records": AUDIT_REJECTS_SQL,
    "exclude_names": EXCLUDE_NAMES_SQL,
    "lookup_profiles": LOOKUP_PROFILES_SQL,
    "attach_publications": ATTACH_PUBLICATIONS_SQL,
    "distinct_profile_ids": SCREEN_CANDIDATES_SQL,
    "distinct_exclusion_keys": LOAD_EXCLUSIONS_SQL,
    "best_affiliation_score": BEST_AFFILIATION_SCORE_SQL,
    "count_valid_profiles": COUNT_VALID_PROFILES_SQL,
    "count_checked_publications": CHECKED_PUBLICATION_COUNTS_SQL,
    "count_sdg_publications": SDG_PUBLICATION_COUNT_SQL,
    "cap_candidates": CAP_CANDIDATES_SQL,
    "cap_publications": CAP_PUBLICATIONS_SQL,
    "sort_audit_report": AUDIT_WITH_EXCLUSIONS_SQL,
    "union_candidates": UNION_CANDIDATES_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "split_authors": AUTHOR_MENTIONS_SQL,
    "join_authors": JOIN_AUTHORS_SQL,
    "normalize_year": NORMALIZE_YEAR_SQL,
    "build_search_url": BUILD_SEARCH_URL_SQL,
}
