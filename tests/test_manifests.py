"""Descriptor and manifest checks against expected-result SQL and hand-made inputs."""

from __future__ import annotations

import pytest
from staffline.sources import descriptors as D


@pytest.mark.parametrize(
    "doc",
    [
        {"fields": [{"name": "x", "type": "double", "nullable": True}]},
        {"fields": [{"name": "x", "type": "string"}]},
        {"fields": []},
    ],
)
def test_descriptor_from_json_rejects(doc):
    with pytest.raises(D.InvalidDescriptor):
        D.from_json(doc)
