"""Pages whose markup says little or the wrong thing about where the article is."""

from itertools import product

import pytest

from ledger_analytics.llm.html_text import PRIOR, main_text, minimum_cut

SENTENCE = "The shop opened its second branch in spring, and the queue on Mondays has grown shorter since. "
ARTICLE = (f"<h1>A second branch</h1><p>{SENTENCE}</p><p>{SENTENCE * 2}</p><h2>What is new</h2>"
           f"<ul><li>Longer hours</li><li>Free parking</li></ul><p>{SENTENCE}</p>")
TEXT = " ".join(["A second branch", SENTENCE.strip(), (SENTENCE * 2).strip(), "What is new Longer hours Free parking", SENTENCE.strip()])
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul>"
SIDE = "<div class='sidebar'><h3>Popular</h3><p>Ten tips for shirts.</p></div>"
COMMENTS = f"<div class='comments'><div><p>{SENTENCE * 9}</p><p>{SENTENCE * 9}</p></div></div>"


@pytest.mark.parametrize("page", [
    f"<body class='page no-sidebar'>{MENU}<div>{ARTICLE}</div></body>",
    f"<body>{MENU}<div class='content with-sidebar'>{ARTICLE}</div>{SIDE}</body>",
    f"<body><div>{MENU}</div><div><div>{ARTICLE}</div></div>{SIDE}<div class='footer'><p>All rights reserved.</p></div></body>",
    f"<body>{MENU}<article>{ARTICLE}</article>{SIDE}{COMMENTS}</body>"])
def test_article_is_whole(page):
    assert main_text(page, PRIOR) == TEXT


def test_long_comments_are_not_the_article():
    assert "branch" not in main_text(f"<body>{COMMENTS}</body>", PRIOR)


def test_cheapest_of_all_cuts():
    scores, edges = [2.0, -0.7, 0.4, -1.5, 1.1], [(0, 1, 0.5), (1, 2, 0.6), (2, 3, 0.3), (3, 4, 0.9), (0, 4, 0.2)]

    def cost(content):
        return (sum(abs(s) for s, c in zip(scores, content) if (s > 0) != c)
                + sum(w for a, b, w in edges if content[a] != content[b]))

    assert cost(minimum_cut(scores, edges)) == pytest.approx(min(map(cost, product([True, False], repeat=5))))
