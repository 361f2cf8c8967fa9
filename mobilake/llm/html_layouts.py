"""Invented web pages that mark which of their text belongs to the article, to train the block labeller.

Words are random letters, so that nothing is learned about a language. What can be learned is how pages
are built: the tags and names around each part, its usual phrases, its length, and its neighbours.
"""

from __future__ import annotations

import random

#: For each part besides the article: tags it may have, names it goes by, and phrases found there.
PARTS = {
    "nav": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs topnav main-menu links", "home about contact menu search next previous"),
    "header": ("header div", "header masthead site-header topbar branding logo tagline", "welcome news online edition since"),
    "footer": ("footer div", "footer site-footer colophon copyright bottom legal imprint", "© copyright rights reserved privacy terms imprint"),
    "sidebar": ("aside div", "sidebar side aside widget related recommended popular trending right-column", "related popular recommended more read also latest"),
    "notice": ("div section aside", "notice cookie cookie-banner consent alert gdpr popup modal message", "cookies accept privacy notice agree we use subscribe continue"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo ad-slot adsbygoogle", "advertisement sponsored buy now offer"),
    "form": ("form div", "form search login signup contact newsletter subscribe", "email name password send submit subscribe search"),
    "comments": ("section div ol", "comments comment-list comment replies responses discussion respond", "reply comments says wrote ago likes report"),
}
MAIN = ("article main div section", "article content post entry entry-content post-body story main text article-body page-content")
#: Starts every text of the article, so that it is known again once the page is cut into blocks.
MARK = "\x02"
NEUTRAL = "container wrapper row inner block box group col wrap grid"


class Layouts:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, n: int) -> str:
        r = self.random
        made = ["".join(r.choices("aeinorstlmdhuécg", k=r.randint(1, 11))) for _ in range(n)]
        return " ".join(w.capitalize() if r.random() < 0.1 else w for w in made)

    def sentence(self, most: int) -> str:
        r = self.random
        return self.words(1 + int((most - 1) * r.random() ** 2)).capitalize() + r.choice([".", ".", ".", "!", "", ""])

    def opened(self, tags: str, names: str) -> tuple[str, str]:
        """A start tag and its end: a tag that tells what it holds, a name that does, or both."""
        r = self.random
        tag = r.choice(tags.split()) if r.random() < 0.6 else "div"
        told = tag not in ("div", "ul", "ol", "section")
        name = r.choice(names.split()) if not told or r.random() < 0.4 else ""
        if name and r.random() < 0.3:
            name += r.choice([" ", "-", "_"]) + r.choice(NEUTRAL.split())
        return f"<{tag} {r.choice(['class', 'class', 'id'])}=\"{name}\">" if name else f"<{tag}>", f"</{tag}>"

    def part(self, kind: str) -> str:
        r = self.random
        tags, names, phrases = PARTS[kind]
        start, end = self.opened(tags, names)

        def line(most: int) -> str:
            said = " ".join(r.sample(phrases.split(), r.randint(1, 3))) if r.random() < 0.4 else ""
            return f"{said} {self.sentence(most)}" if r.random() < 0.8 or not said else said.capitalize()

        if kind == "nav" or kind in ("sidebar", "footer") and r.random() < 0.5:
            items = [f'<a href="/x">{self.words(r.randint(1, 4 if kind == "nav" else 9))}</a>' for _ in range(r.randint(2, 9))]
            inner = "".join(f"<li>{i}</li>" for i in items) if r.random() < 0.8 else " ".join(items)
            inner = inner if "<ul" in start or "<li>" not in inner else f"<ul>{inner}</ul>"
        elif kind == "form":
            inner = "".join(f"<label>{line(3)}</label><input>" for _ in range(r.randint(1, 4))) + f"<button>{line(2)}</button>"
        elif kind == "comments":
            each = r.choice(["<div class=\"comment\"><b>{0}</b><p>{1}</p></div>", "<li><p>{0}</p><p>{1}</p></li>", "<p>{1}</p>", "<article class=\"comment\"><p>{1}</p></article>"])
            inner = f"<h3>{line(3)}</h3>" + "".join(each.format(self.words(2), line(60)) for _ in range(r.randint(1, 8)))
        else:
            holder = r.choice(["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<span>{}</span>"])
            inner = (f"<h3>{line(5)}</h3>" if r.random() < 0.3 else "") + "".join(holder.format(line(30)) for _ in range(r.randint(1, 3)))
        return start + inner + end

    def own(self, most: int) -> str:
        return MARK + self.sentence(most)

    def article(self) -> list[str]:
        """The article's own blocks."""
        r = self.random
        blocks = [f"<h1>{self.own(14)}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.choice([1, 2, 3, 5, 8, 12, 20, 40])):
            kind = r.random()
            if kind < 0.8:
                text = self.own(r.choice([4, 20, 60, 120]))
                text = text.replace(" ", r.choice([" <b>", " <i>", " <br>", ' <a href="/y">']), 1) if r.random() < 0.2 else text
                blocks.append(f"<p>{text}" + "</p>" * (r.random() < 0.9))
            elif kind < 0.88:
                blocks.append(f"<h2>{self.own(8)}</h2>")
            elif kind < 0.94:
                blocks.append("<ul>" + "".join(f"<li>{self.own(15)}</li>" for _ in range(r.randint(1, 6))) + "</ul>")
            else:
                tag = r.choice(["blockquote", "pre", "figcaption", "td", "div"])
                blocks.append(f"<{tag}>{self.own(30)}</{tag}>")
        return blocks

    def page(self) -> str:
        r = self.random
        some = lambda kinds, most: [self.part(k) for k in r.choices(kinds, k=r.randint(0, most))]
        start, end = self.opened(*MAIN) if r.random() < 0.85 else ("<div>", "</div>")
        inside = self.article()
        for part in some(["advert", "notice", "sidebar", "form"], 2):
            inside.insert(r.randint(0, len(inside)), part)
        inside += some(["comments", "sidebar", "form", "notice", "footer", "nav"], 2)
        if r.random() < 0.2:
            inside.insert(0, self.part(r.choice(["nav", "notice", "advert"])))
        before = some(["nav", "header", "advert", "notice", "sidebar", "form", "nav"], 4)
        after = some(["comments", "sidebar", "advert", "footer", "notice", "form", "footer"], 4)
        body = "".join([*before, start, *inside, end, *after])
        return f'<body><div class="{r.choice(NEUTRAL.split())}">{body}</div></body>' if r.random() < 0.4 else f"<body>{body}</body>"
