"""Fragments of DuckDB SQL that the ``*_SQL`` constants share. They take other routes than the library does."""

TOPIC_TABLES = {
    "questions.pending": "pending_messages",
    "answers.validated": "generated_messages",
    "answers.success": "accepted_messages",
    "answers.retry": "retry_messages",
    "answers.rejected.lowquality": "rejected_messages",
}

_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"


def strip(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}_]+')"


def scored_sql(
    source: str, human: str = "answer_ref", reply: str = "answer_llm"
) -> str:
    """The source with m, n, lcs and score, by the method of Hunt and Szymanski (1977).

    ends[k] is the earliest position in the human answer at which a common subsequence of length k can end.
    """
    return f"""(
        SELECT * EXCLUDE (a, b), if(lcs = 0, 0, 2 * lcs / (m + n))::DOUBLE AS score
        FROM (
            SELECT *, len(a)::INT AS m, len(b)::INT AS n, len(list_reduce(
                [[i FOR i IN range(1, len(a) + 1) IF a[i] = word] FOR word IN b],
                lambda ends, hits: list_filter(
                    [least(ends[k], [i FOR i IN hits IF i > coalesce(ends[k - 1], 0)][1])
                        FOR k IN range(1, len(ends) + 2)],
                    lambda place: place IS NOT NULL),
                []::BIGINT[]))::INT AS lcs
            FROM (SELECT *, {tokens(human)} AS a, {tokens(reply)} AS b FROM {source})))"""


def _json_object_sql(text: str) -> str:
    return f"""CASE WHEN json_valid({text}) THEN
        CASE WHEN json_type({text}) = 'OBJECT' AND len(json_keys({text})) = list_unique(json_keys({text}))
        THEN {text} END END"""


def _json_field_sql(path: str, sql_type: str, *json_types: str) -> str:
    kinds = ", ".join(f"'{kind}'" for kind in json_types)
    return f"CASE WHEN json_type(doc, '$.{path}') IN ({kinds}) THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"


def _json_string_sql(path: str) -> str:
    return _json_field_sql(path, "VARCHAR", "VARCHAR")


def _json_integer_sql(path: str, sql_type: str = "INT") -> str:
    return _json_field_sql(path, sql_type, "BIGINT", "UBIGINT")


def _json_number_sql(path: str, sql_type: str = "DOUBLE") -> str:
    return _json_field_sql(path, sql_type, "BIGINT", "UBIGINT", "DOUBLE")


def decoded_messages_sql(table: str) -> str:
    """A message table with ``doc``, its payload if that is readable, and the payload's fields."""
    return f"""(
        SELECT *,
            coalesce(nullif({_json_string_sql("question_id")}, ''), nullif({_json_integer_sql("question_id", "HUGEINT")}, 0)::VARCHAR)
                AS question_id,
            nullif({_json_string_sql("trace_id")}, '') AS trace_id,
            {_json_string_sql("question_text")} AS question_text,
            {_json_string_sql("answer_ref")} AS answer_ref,
            {_json_string_sql("answer_llm")} AS answer_llm,
            {_json_integer_sql("retry_count")} AS retry_count,
            {_json_number_sql("score" if table == "rejected_messages" else "quality_score")} AS quality_score,
            {_json_number_sql("ts", "DECIMAL(30, 9)")} AS epoch
        FROM (SELECT *, {_json_object_sql("payload")} AS doc FROM {table}))"""


ALL_MESSAGES = "({})".format(
    " UNION ALL ".join(
        f"SELECT '{topic}' AS topic, * FROM {table}"
        for topic, table in TOPIC_TABLES.items()
    )
)

QUESTIONS = f"""(
    SELECT id, class_index, id::VARCHAR AS question_id, {strip("best_answer")} AS answer_ref,
        {strip("coalesce(question_title, '') || ' ' || coalesce(question_content, '')")} AS question_text
    FROM corpus)"""

VALID_REQUESTS = f"(FROM {decoded_messages_sql('pending_messages')} WHERE question_id IS NOT NULL AND question_text <> '')"

STORABLE_ANSWERS = f"""(
    FROM {decoded_messages_sql("accepted_messages")}
    WHERE question_id IS NOT NULL AND question_text IS NOT NULL AND answer_llm IS NOT NULL)"""

RETRY_EVENTS = f"""(
    FROM {decoded_messages_sql("retry_messages")}
    WHERE question_id IS NOT NULL AND retry_count IS NOT NULL AND quality_score IS NOT NULL)"""

TRAFFIC = f"""(
    SELECT * REPLACE (coalesce(retry_count, 0) AS retry_count)
    FROM (SELECT *, false AS is_reply FROM {decoded_messages_sql("pending_messages")}
        UNION ALL SELECT *, true FROM {decoded_messages_sql("generated_messages")})
    WHERE trace_id IS NOT NULL)"""

SCORED_GENERATIONS = scored_sql("generations")

DRAW_REPLIES = """(
    SELECT * REPLACE (coalesce(retry_count, 0) AS retry_count) FROM generations WHERE trace_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trace_id, coalesce(retry_count, 0) ORDER BY gen_id) = 1)"""

CALLS = f"""(
    SELECT * EXCLUDE (doc), started_at::DATE AS call_date, error_message IS NULL AS ok,
        coalesce(error_message ILIKE '%quota%', false) AS quota,
        {strip(_json_string_sql("choices[0].message.content"))} AS answer_llm,
        {_json_string_sql("choices[0].finish_reason")} AS finish_reason,
        {_json_integer_sql("usage.prompt_tokens")} AS prompt_tokens,
        {_json_integer_sql("usage.completion_tokens")} AS completion_tokens
    FROM (SELECT DISTINCT *, {_json_object_sql("response_body")} AS doc FROM model_calls))"""

# Each logged generation under the default retry policy. "tries" is its retry count.
REPLAYED_GENERATIONS = f"""(
    SELECT trace_id, tries, arg_min(question_id, call_id) AS called_question, bool_or(ok) AS answered,
        count(*)::INT AS calls, count(error_message)::INT AS llm_retries, sum(wait)::BIGINT AS backoff_ms,
        if(bool_or(ok), sum(wait + coalesce(duration_ms, 0)), NULL)::BIGINT AS llm_latency_ms,
        arg_max(error_message, call_id) AS last_error, min(answer_llm) FILTER (ok) AS reply,
        min(call_id) FILTER (ok) AS call_id, min(started_at) FILTER (ok) AS started_at
    FROM (
        SELECT *, coalesce(retry_count, 0) AS tries, row_number() OVER calls AS place,
            CASE WHEN lag(quota) OVER calls THEN 3600000 ELSE [0, 2000, 4000][place] END AS wait
        FROM {CALLS} WHERE trace_id IS NOT NULL
        WINDOW calls AS (PARTITION BY trace_id, coalesce(retry_count, 0) ORDER BY call_id)
        QUALIFY place <= 3 AND sum(ok::INT) OVER calls = ok::INT)
    GROUP BY trace_id, tries)"""

SERVED_REQUESTS = f"""(
    SELECT r.*, g.* EXCLUDE (trace_id)
    FROM {VALID_REQUESTS} r LEFT JOIN {REPLAYED_GENERATIONS} g ON r.trace_id = g.trace_id AND coalesce(r.retry_count, 0) = g.tries)"""
