import base64
import binascii
import json
import os
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from ferry.plans import callbacks
from tests.conftest import data_dir
from tests.oracle import assert_same

_STRICT = re.compile(r"^[A-Za-z0-9+/]*={0,2}$")


def brute_decode(body):
    """(file_name, content, size, reject) of one envelope, with Python's parsers."""
    if body is None:
        return None, None, None, "NO_FILE"
    try:
        doc = ET.fromstring(re.sub(r"^\s*<\?xml[^>]*\?>", "", body))
    except ET.ParseError:
        return None, None, None, "NO_FILE"
    files = doc.findall("./file") if doc.tag == "files" else []
    if not files:
        return None, None, None, "NO_FILE"
    text = (files[0].text or "").strip()
    if not text:
        return None, None, None, "NO_FILE"
    if not _STRICT.match(text) or len(text) % 4:
        return files[0].get("name"), None, None, "BAD_BASE64"
    content = binascii.a2b_base64(text)
    return files[0].get("name"), content, len(content), None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_callbacks_matches_reference(spark, scale):
    root = data_dir(scale)
    assert_same(callbacks.validate_callbacks(spark, root), root, callbacks.VALIDATE_CALLBACKS_SQL)
