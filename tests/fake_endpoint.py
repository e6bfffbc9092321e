"""A fake chat-completions service that implements the ``http.client`` interface without opening a socket."""

import json
import uuid
from types import SimpleNamespace


class EchoConnection:
    """Echoes each request along with its connection ID. On reuse, 'after a pause' simulates a dropped connection."""

    def __init__(self, endpoint: str, timeout_seconds: float):
        self.name, self.sent = uuid.uuid4().hex, None

    def request(self, method: str, path: str, body: bytes, headers: dict) -> None:
        if self.sent and b"after a pause" in body:
            raise BrokenPipeError
        self.sent = {
            "connection": self.name,
            "path": path,
            "body": json.loads(body),
            **headers,
        }

    def getresponse(self) -> SimpleNamespace:
        question = self.sent["body"]["messages"][0]["content"]
        if question == "refused":
            return SimpleNamespace(status=429, read=lambda: b"Quota spent")
        choice = {
            "message": {"content": f" {json.dumps(self.sent)}\n"},
            "finish_reason": "length",
        }
        response_body = json.dumps({"choices": [] if question == "empty" else [choice]})
        return SimpleNamespace(status=200, read=response_body.encode)

    def close(self) -> None:
        self.sent = None
