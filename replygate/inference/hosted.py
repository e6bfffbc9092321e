"""HTTP client for hosted models that implement the standard chat completions API."""

import hashlib
import http.client
import json
import os
import threading
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from replygate.functions.text import WHITESPACE
from replygate.inference.client import Call, CallFailed, Completion, ModelClient


def _get_string_at_path(value: object, *path: str | int) -> str:
    """Return the string at ``path`` in parsed JSON, or '' if any level is missing or has the wrong type."""
    for key in path:
        try:
            value = value[key]
        except (LookupError, TypeError):
            return ""
    return value if isinstance(value, str) else ""


def direct_connection(
    endpoint: str, timeout_seconds: float
) -> http.client.HTTPConnection:
    url = urlsplit(endpoint)
    connection_cls = {
        "http": http.client.HTTPConnection,
        "https": http.client.HTTPSConnection,
    }[url.scheme]
    return connection_cls(url.netloc, timeout=timeout_seconds)


@dataclass(frozen=True)
class HostedClient(ModelClient):
    """Client that sends each question as a single message, using one persistent connection per thread.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it never appears
    in a query plan, log or checkpoint. ``connect`` is the connection factory and can be replaced to use a proxy.
    Retried tasks resend the same ``Idempotency-Key``, so services that support the header bill each call only once.
    """

    endpoint: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0
    connect: Callable[[str, float], http.client.HTTPConnection] = direct_connection
    _threads: threading.local | None = field(default=None, repr=False, compare=False)

    columns = ("question_text", "trace_id", "retry_count")

    def prepare(self, requests: DataFrame, row_id_col: str) -> DataFrame:
        return requests.withColumns(
            {name: lit("") for name in self.columns if name not in requests.columns}
        )

    def open(self) -> "HostedClient":
        if self.key_variable and self.key_variable not in os.environ:
            raise RuntimeError(
                f"The environment variable {self.key_variable} is not set on this executor."
            )
        return replace(self, _threads=threading.local())

    def _post(self, body: bytes, headers: dict[str, str]) -> tuple[int, bytes]:
        cached_connection = vars(self._threads).pop("connection", None)
        connection = cached_connection or self.connect(
            self.endpoint, self.timeout_seconds
        )
        try:
            connection.request(
                "POST",
                urlsplit(self.endpoint)._replace(scheme="", netloc="").geturl(),
                body,
                headers,
            )
            response = connection.getresponse()
            status, content = response.status, response.read()
        except Exception as exc:
            connection.close()
            # The server may have closed an idle connection, so reconnect instead of failing the call.
            if cached_connection and isinstance(exc, ConnectionError):
                return self._post(body, headers)
            raise
        self._threads.connection = connection
        return status, content

    def complete(self, call: Call) -> Completion:
        message = {"role": "user", "content": call.request["question_text"]}
        body = json.dumps(
            {
                "model": call.model_name,
                "messages": [message],
                "max_tokens": call.max_tokens,
            }
        )
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        if trace_id := call.request["trace_id"]:
            idempotency_payload = json.dumps(
                [trace_id, call.request["retry_count"] or 0, call.number, body]
            )
            headers["Idempotency-Key"] = hashlib.sha256(
                idempotency_payload.encode()
            ).hexdigest()

        status, content = self._post(body.encode(), headers)
        if status != http.client.OK:
            # Only the response body distinguishes an exhausted quota from a transient rate limit.
            raise CallFailed(f"{status} {content.decode(errors='replace')}")
        response = json.loads(content)
        text = _get_string_at_path(response, "choices", 0, "message", "content").strip(
            WHITESPACE
        )
        return Completion(
            text,
            _get_string_at_path(response, "choices", 0, "finish_reason") == "length",
        )
