"""Topic names and table schemas."""

# Model requests: initial attempts and regenerations.
PENDING_TOPIC = "questions.pending"
# Replies awaiting the quality gate. Despite the topic's name, they are not scored yet.
GENERATED_TOPIC = "answers.validated"
ACCEPTED_TOPIC = "answers.success"
RETRY_TOPIC = "answers.retry"
REJECTED_TOPIC = "answers.rejected.lowquality"

TOPICS = (PENDING_TOPIC, GENERATED_TOPIC, ACCEPTED_TOPIC, RETRY_TOPIC, REJECTED_TOPIC)

# Output topics of the optional filters upstream of the worker and the quality gate.
UNANSWERED_TOPIC = "questions.unanswered"
DEDUPLICATED_TOPIC = "answers.first"

# origin_offset is a header holding the offset of the initial request that led to the message.
MESSAGES = (
    "msg_offset bigint, sent_at timestamp_ntz, payload string, origin_offset bigint"
)
QUARANTINE = "topic string, msg_offset bigint, sent_at timestamp_ntz, reason string, payload string"

CORPUS_FILES = "file_no bigint, csv_text string"
CORPUS = "id bigint, class_index int, question_title string, question_content string, best_answer string"
LISTED_FILES = "file string, size_bytes bigint, modified_ms bigint, problem string"
LOADED_FILES = (
    f"{LISTED_FILES}, records bigint, first_bad_record bigint, id_offset bigint"
)

ANSWERS = "question_id string, question_text string, answer_llm string, quality_score double, created_at timestamp_ntz"
RETRY_SCORES = "question_id string, retry_count int, quality_score double, created_at timestamp_ntz"
CALL_METRICS = "question_id string, llm_latency_ms bigint, llm_retries int, created_at timestamp_ntz"

# Non-nullable columns of each keyed table. The first column is the primary key.
REQUIRED = {
    "corpus": ("id", "class_index"),
    "answers": ("question_id", "question_text"),
    "call_metrics": ("question_id", "llm_latency_ms", "llm_retries"),
}

MODEL_CALLS = (
    "call_id bigint, question_id string, trace_id string, retry_count int, model_name string, "
    "started_at timestamp_ntz, duration_ms bigint, error_message string, response_body string"
)
GENERATIONS = (
    "gen_id bigint, question_id string, trace_id string, retry_count int, model_name string, "
    "question_text string, answer_ref string, answer_llm string, ts timestamp_ntz"
)
