"""A pretrained sentence encoder in ONNX format. Requires ``onnxruntime`` and ``tokenizers`` on the executors."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from replygate.learning.meaning import EncodeFn

# Maps common transformer input names to the corresponding attributes of the tokenizer output.
_INPUT_ATTRIBUTES = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


@dataclass(frozen=True)
class SentenceModel:
    """An ``EncoderFactory`` that sum-pools token embeddings, which must be the model's first output.

    Both paths are opened on the executors, so put the files on a shared mount or ship them with ``--files``. Texts
    longer than ``window`` tokens are split into multiple windows rather than truncated.
    """

    model_path: str
    tokenizer_path: str
    window: int = 256
    batch_size: int = 32

    def __call__(self) -> EncodeFn:
        import onnxruntime
        import tokenizers

        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            self.model_path, options, ["CPUExecutionProvider"]
        )
        tokenizer = tokenizers.Tokenizer.from_file(self.tokenizer_path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return partial(self._encode, session, tokenizer)

    def _windows(self, tokenizer, text: str) -> list:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self.window - tokenizer.num_special_tokens_to_add(False))
        with_special_tokens = tokenizer.post_process(encoding)
        return (
            [with_special_tokens, *with_special_tokens.overflowing]
            if len(encoding)
            else []
        )

    def _encode(self, session, tokenizer, texts: pa.Array) -> np.ndarray:
        windows = [
            (i, window)
            for i, text in enumerate(texts.to_pylist())
            for window in self._windows(tokenizer, text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda item: len(item[1]))
        embeddings = np.zeros((len(texts), session.get_outputs()[0].shape[-1]))
        for start in range(0, len(windows), self.batch_size):
            text_indices, batch = zip(*windows[start : start + self.batch_size])
            inputs = {
                name: _pad_sequences([getattr(window, attr) for window in batch])
                for name, attr in _INPUT_ATTRIBUTES.items()
            }
            token_embeddings = session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]
            np.add.at(
                embeddings,
                list(text_indices),
                np.einsum("wt,wtd->wd", inputs["attention_mask"], token_embeddings),
            )
        return embeddings


def _pad_sequences(sequences: list[list[int]]) -> np.ndarray:
    max_length = max(map(len, sequences))
    return np.array(
        [seq + [0] * (max_length - len(seq)) for seq in sequences], np.int64
    )
