"""Pages inside forms, and broken markup."""

from __future__ import annotations

import time

import pytest

from salesmart.llm.pages import Page


@pytest.mark.parametrize("html", [
    "<form><article><p>Own text</p></article></form>",
    "<form id='aspnetForm'><header>Site</header><nav>Menu</nav><div><p>Own text</p></div></form>",
    "<body><form><h1>Own</h1><p>text</p><form>Your name <input></form></form>",
    "<div class='sidebar'><form>Search</form></div><p>Own text</p><form class='signup'><p>Your mail</p></form>",
])
def test_forms_around_a_page_keep_its_text(html):
    assert Page(html).text(set()) == "Own text"


@pytest.mark.parametrize("broken", ["<b>x ", "</i></p>x ", "<div>x ", "<li><b>x "])
def test_unclosed_and_stray_tags_take_linear_time(broken):
    started = time.process_time()
    assert Page(broken * 50_000).text(set()) == " ".join(["x"] * 50_000)
    # Time that grows with the square would take minutes.
    assert time.process_time() - started < 20
