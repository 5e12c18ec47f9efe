"""DuckDB statements for those columns of the corpus queries that SQL can state. Tests compare the two."""

TEXT_COUNTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three_words
    FROM placed WINDOW along AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT row, place FROM windows WHERE three_words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, three_words) > 1
), covered AS (
    SELECT row, count(DISTINCT place + step) AS words FROM repeated, range(3) AS steps(step) GROUP BY row
)
SELECT doc_id, len(texts.words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row)
"""

EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
        AND len([value FOR value IN embedding IF value != 0]) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_cosine_similarity(query.vector, other.vector) AS score
    FROM usable AS query JOIN usable AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
