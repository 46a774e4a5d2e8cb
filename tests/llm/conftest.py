import pytest

from waxtally.llm import side_tables, site_templates


@pytest.fixture(params=["short tables", "long tables"])
def either_plan(request, monkeypatch):
    """Run the test twice: with default settings, and with every table treated as too large to broadcast."""
    if request.param == "long tables":
        request.getfixturevalue("as_if_large")
        for module in (side_tables, site_templates):
            monkeypatch.setattr(module, "SHORT_ROWS", -1)
