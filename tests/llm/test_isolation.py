from __future__ import annotations

import re
from pathlib import Path

from matinee import llm

PACKAGE_DIR = Path(llm.__file__).parent


def test_other_modules_do_not_import_llm_package():
    other_modules = [
        module
        for module in PACKAGE_DIR.parent.rglob("*.py")
        if PACKAGE_DIR not in module.parents
    ]
    assert other_modules and not [
        module for module in other_modules if re.search(r"\bllm\b", module.read_text())
    ]


def test_executor_kernels_import_only_other_kernels():
    source_code = "\n".join(
        module.read_text() for module in (PACKAGE_DIR / "kernels").glob("*.py")
    )
    imported_packages = re.findall(
        r"^from (matinee[\w.]*)\.\w+ import", source_code, re.MULTILINE
    )
    assert set(imported_packages) == {"matinee.kernels", "matinee.llm.kernels"}
