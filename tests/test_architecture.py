from __future__ import annotations

import re
from pathlib import Path

import pytest

import matinee

LAYERS = [
    "kernels",
    "functions",
    "runtime",
    "operators",
    "sources",
    "models",
    "jobs",
    "streaming",
    "plans",
]


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_imports_only_from_same_or_lower_layers(layer):
    code = "\n".join(
        module.read_text()
        for module in (Path(matinee.__file__).parent / layer).glob("*.py")
    )
    imported = set(re.findall(r"^from matinee\.(\w+)", code, re.MULTILINE))
    assert imported <= set(LAYERS[: LAYERS.index(layer) + 1])
