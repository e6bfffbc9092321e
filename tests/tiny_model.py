"""A stub sentence embedding model, serialized as a valid ONNX file, that looks up token embeddings in a small table."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

WORD_VECTORS = {
    "[PAD]": [9, 9, 9],
    "[CLS]": [0, 0, 0],
    "car": [1, 0, 0],
    "automobile": [1, 0, 0],
    "red": [0, 1, 0],
    "[UNK]": [0, 0, 1],
}
_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_tensor_info(name: bytes, element_type: int, *dims: int | bytes) -> bytes:
    shape = _encode_message(
        *[(1, _encode_message((1 if isinstance(dim, int) else 2, dim))) for dim in dims]
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, element_type), (2, shape))))),
    )


def write(output_dir: Path) -> tuple[str, str]:
    """Write the model and its tokenizer, and return their paths."""
    embeddings = np.array(list(WORD_VECTORS.values()), np.float32)
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            _encode_message(
                (1, len(embeddings)),
                (1, 3),
                (2, _FLOAT),
                (8, b"table"),
                (9, embeddings.tobytes()),
            ),
        ),
        (11, _encode_tensor_info(b"input_ids", _INT64, b"batch", b"tokens")),
        (12, _encode_tensor_info(b"vectors", _FLOAT, b"batch", b"tokens", 3)),
    )
    (output_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )

    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(WORD_VECTORS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(output_dir / "tokenizer.json"))
    return str(output_dir / "model.onnx"), str(output_dir / "tokenizer.json")
