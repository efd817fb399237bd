"""DuckDB SQL equivalents of the review queries that have exact results."""

_WITH_TOKENS = r"""
WITH split AS (
    SELECT review_id, regexp_extract_all(
        review_text, '[\pL\pM\pN]+(?:''[\pL\pM\pN]+)*|[^\t-\r\x{85}\pZ]'
    ) AS found
    FROM reviews
),
tokens AS (
    SELECT review_id, (generate_subscripts(found, 1) - 1)::INT AS token_pos, unnest(found) AS token FROM split
)"""

_WITH_TAGS = rf"""{_WITH_TOKENS},
likeliest AS (SELECT kind, term, first(tag ORDER BY weight DESC, tag) AS listed FROM lexicon GROUP BY ALL),
tagged AS (
    SELECT tokens.*, CASE WHEN listed IS NOT NULL THEN listed
        WHEN NOT regexp_matches(token, '[\pL\pN]') THEN 'SYM' WHEN regexp_full_match(token, '[0-9]+') THEN 'CD'
        WHEN regexp_matches(token, '^\p{{Lu}}') THEN 'NNP' WHEN token LIKE '%ing' THEN 'VBG'
        WHEN token LIKE '%ed' THEN 'VBD' WHEN token LIKE '%ly' THEN 'RB' WHEN token LIKE '%s' THEN 'NNS'
        ELSE 'NN' END AS tag
    FROM tokens LEFT JOIN likeliest ON kind = 'pos' AND term = lower(token)
)"""

WITH_SCORES = rf"""{_WITH_TOKENS},
terms AS (
    SELECT term, max(weight) FILTER (tag = 'valence') AS valence, max(weight) FILTER (tag = 'booster') AS boost,
        IF(bool_or(tag = 'negator'), -0.74, 1)::DOUBLE AS factor
    FROM lexicon WHERE kind = 'sentiment' GROUP BY term
),
words AS (
    SELECT review_id, token_pos, coalesce(valence, 0) AS base, coalesce(boost, 0) AS boost,
        coalesce(factor, 1) AS factor,
        NOT regexp_matches(token, '\p{{Ll}}') AND bool_or(regexp_matches(token, '\p{{Ll}}')) OVER review AS shouted,
        min(token_pos) FILTER (lower(token) = 'but') OVER review AS but_pos
    FROM tokens LEFT JOIN terms ON term = lower(token) WHERE regexp_matches(token, '[\pL\pN]')
    WINDOW review AS (PARTITION BY review_id)
),
valences AS (
    SELECT review_id,
        (base + sign(base) * IF(shouted, 0.733, 0) + sign(base) * lag(boost, 1, 0) OVER text
            + sign(base) * lag(boost, 2, 0) OVER text * 0.95 + sign(base) * lag(boost, 3, 0) OVER text * 0.9)
        * lag(factor, 1, 1) OVER text * lag(factor, 2, 1) OVER text * lag(factor, 3, 1) OVER text
        * CASE WHEN token_pos < but_pos THEN 0.5 WHEN token_pos > but_pos THEN 1.5 ELSE 1 END AS v
    FROM words WINDOW text AS (PARTITION BY review_id ORDER BY token_pos)
),
sums AS (
    SELECT review_id, sum(IF(v < 0, 1 - v, 0)) AS neg, count(*) FILTER (v = 0) AS neu,
        sum(IF(v > 0, v + 1, 0)) AS pos, greatest(neg + neu + pos, 1) AS total,
        least(len(regexp_extract_all(any_value(review_text), '!')), 4) AS marks,
        IF(abs(sum(v)) > 1e-9, sum(v) + sign(sum(v)) * 0.292 * marks, 0) AS x
    FROM reviews LEFT JOIN valences USING (review_id) GROUP BY review_id
),
by_lexicon AS (
    SELECT review_id, neg / total AS lex_neg, neu / total AS lex_neu, pos / total AS lex_pos,
        x / sqrt(x * x + 15) AS lex_compound
    FROM sums
),
logits AS (
    SELECT review_id, count(*) AS n, coalesce(sum(weights[1]), 0) / sqrt(n) AS neg,
        coalesce(sum(weights[2]), 0) / sqrt(n) AS neu, coalesce(sum(weights[3]), 0) / sqrt(n) AS pos,
        exp(neg) + exp(neu) + exp(pos) AS total
    FROM tokens LEFT JOIN model_weights ON model_name = 'sentiment' AND unit_name = lower(token)
    GROUP BY review_id
),
by_model AS (
    SELECT review_id, exp(neg) / total AS model_neg, exp(neu) / total AS model_neu,
        exp(pos) / total AS model_pos,
        CASE greatest(neg, neu, pos) WHEN neg THEN 'negative' WHEN neu THEN 'neutral' ELSE 'positive' END AS label,
        greatest(model_neg, model_neu, model_pos) AS confidence
    FROM logits WHERE n <= 512
),
scored AS (
    SELECT review_id, product_id, score, review_text, lex_neg, lex_neu, lex_pos, lex_compound,
        model_neg, model_neu, model_pos,
        CASE WHEN n IS NULL THEN 'no_text' WHEN n > 512 THEN 'too_long' END AS error
    FROM reviews LEFT JOIN logits USING (review_id)
    LEFT JOIN (by_model JOIN by_lexicon USING (review_id)) USING (review_id)
),
rated AS (FROM scored WHERE error IS NULL AND score IS NOT NULL)"""

EXPORTED_REVIEWS = """
SELECT review_id AS id, nullif(product_id, '') AS product_id, score, nullif(review_text, '') AS review_text
FROM reviews
"""

RATING_COUNTS = """
SELECT score, count(*) AS n, n / sum(n) OVER () AS share, row_number() OVER (ORDER BY n DESC, score) AS count_rank
FROM reviews WHERE score IS NOT NULL GROUP BY score
"""

REVIEW_TOKENS = f"{_WITH_TOKENS} FROM tokens"

POS_TAGS = f"{_WITH_TAGS} FROM tagged"

NAMED_ENTITIES = f"""{_WITH_TAGS},
runs AS (
    SELECT *, count(*) FILTER (tag <> 'NNP') OVER (PARTITION BY review_id ORDER BY token_pos) AS run FROM tagged
),
entities AS (
    SELECT review_id, min(token_pos) AS start_pos, max(token_pos) AS end_pos,
        string_agg(token, ' ' ORDER BY token_pos) AS entity
    FROM runs WHERE tag = 'NNP' GROUP BY review_id, run
)
SELECT entities.*, listed AS entity_type
FROM entities LEFT JOIN likeliest ON kind = 'entity' AND term = lower(entity)
"""

LEXICON_SENTIMENT = f"{WITH_SCORES} FROM by_lexicon"

MODEL_SENTIMENT = f"{WITH_SCORES} FROM by_model"

SCORED_REVIEWS = f"{WITH_SCORES} FROM scored"

SENTIMENT_BY_RATING = f"""{WITH_SCORES}
SELECT score, measure, count(*) AS n, n / sum(n) OVER (PARTITION BY measure) AS share, avg(value) AS mean,
    mean - 1.96 * stddev_samp(value) / sqrt(n) AS ci_low, mean + 1.96 * stddev_samp(value) / sqrt(n) AS ci_high
FROM (
    SELECT score, unnest(['lex_neg', 'lex_neu', 'lex_pos', 'lex_compound']) AS measure,
        unnest([lex_neg, lex_neu, lex_pos, lex_compound]) AS value
    FROM reviews JOIN by_lexicon USING (review_id) WHERE score IS NOT NULL
) GROUP BY score, measure
"""

SCORE_PAIRS = f"""{WITH_SCORES},
binned AS (
    SELECT review_id, score, unnest(range(6)) AS place,
        unnest(['lex_neg', 'lex_neu', 'lex_pos', 'model_neg', 'model_neu', 'model_pos']) AS measure,
        least(floor(10 * unnest([lex_neg, lex_neu, lex_pos, model_neg, model_neu, model_pos]) + 1e-9), 9) AS bin
    FROM rated
)
SELECT x.score, x.measure AS measure_x, y.measure AS measure_y, x.bin::INT AS bin_x, y.bin::INT AS bin_y,
    count(*) AS n
FROM binned x JOIN binned y ON y.review_id = x.review_id AND x.place <= y.place GROUP BY ALL
"""

EXTREME_REVIEWS = f"""{WITH_SCORES}
FROM (
    SELECT score, unnest(['lex_pos', 'lex_neg', 'model_pos', 'model_neg']) AS measure, review_id,
        round(unnest([lex_pos, lex_neg, model_pos, model_neg]), 9) AS measure_value, review_text
    FROM rated
)
QUALIFY row_number() OVER (PARTITION BY score, measure ORDER BY measure_value DESC, review_id) = 1
"""
