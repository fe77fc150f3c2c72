"""Small web pages with labels, made up to train the main text model.

``data-main="1"`` marks an element that belongs to the main text, ``data-main="0"`` one that doesn't.
The mark holds for everything inside, up to the next mark.
"""

_TEXT = ("The river rose two metres overnight, and the lower bridge was closed at dawn. Residents moved "
         "their cars uphill while engineers checked the dam, which held through the whole storm.")
_MORE = "By noon the water had begun to fall. Schools open again on Monday, the mayor said."
_LINKS = "<ul><li><a href='/a'>News</a></li><li><a href='/b'>Sport</a></li><li><a href='/c'>Weather</a></li></ul>"

LABELLED_PAGES = [
    f"""<body data-main="0"><nav>{_LINKS}</nav><div class="ad">Buy one boat, get one free today.</div>
    <article data-main="1"><h1>Flood</h1><p>{_TEXT}</p><p>Rain.</p><p>{_MORE}</p></article>
    <footer>&copy; Valley Post. All rights reserved.</footer></body>""",
    f"""<body data-main="0"><header class="site-header"><a href="/">Valley Post</a>{_LINKS}</header>
    <div class="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept</button></div>
    <main data-main="1"><article><header><h1>Flood in the valley</h1></header><p>{_TEXT}</p>
    <aside data-main="0"><h3>Related</h3>{_LINKS}</aside><h2>What comes next</h2><p>{_MORE}</p>
    <blockquote><p>We were lucky.</p></blockquote><ul><li>Bridge closed</li><li>Dam safe</li></ul></article>
    <section class="comments" data-main="0"><h3>Comments</h3><div class="comment"><p>{_MORE}</p></div>
    <div class="comment"><p>My street was under water for two days and nobody came.</p></div></section></main>
    <aside class="sidebar"><h3>Most read</h3><p>Ten walks for a rainy day.</p>{_LINKS}</aside>
    <footer><p>Contact us by letter or by telephone.</p>{_LINKS}</footer></body>""",
    f"""<body data-main="0"><div id="header"><h2>My travel diary</h2></div><div id="menu">{_LINKS}</div>
    <div id="content" data-main="1"><h1>Day four</h1><div class="entry"><p>{_TEXT}</p><p>{_MORE}</p>
    <table><tr><td>Distance</td><td>14 km</td></tr></table></div>
    <form data-main="0"><p>Subscribe to the newsletter</p><label>Your address</label></form>
    <div class="share-buttons" data-main="0"><a href="#">Share</a> <a href="#">Send</a></div></div>
    <div id="footer"><p>Written by hand since 2009.</p></div></body>""",
    f"""<body data-main="0"><div class="wrapper"><div class="topbar"><p>Call us today</p></div>
    <div class="post" data-main="1"><h1>How dams work</h1><p>{_TEXT}</p><div class="advert" data-main="0">
    <p>Sponsored: dry boots at half the price, only this week.</p></div><p>{_MORE}</p><p>Yes.</p></div>
    <div class="related-posts"><h4>You may also like</h4>{_LINKS}</div>
    <div id="comments"><h4>2 replies</h4><ol><li><p>{_TEXT}</p></li><li><p>Thanks!</p></li></ol></div></div></body>""",
    f"""<body data-main="0"><article data-main="1"><h1>Storm</h1><p>{_TEXT}</p><div class="notice" data-main="0">
    <p>{_TEXT}</p></div><p>{_MORE}</p><form data-main="0"><p>{_MORE}</p></form><ol><li>{_MORE}</li><li>Two</li></ol>
    <aside data-main="0"><p>{_TEXT}</p><p>{_MORE}</p></aside><p>Done.</p><div class="comments" data-main="0">
    <p>{_TEXT}</p><p>{_MORE}</p></div></article><div class="sidebar"><p>{_TEXT}</p><p>{_MORE}</p></div></body>""",
    f"""<body data-main="0"><header><h1>Valley Post</h1><p>{_MORE}</p></header><section data-main="1"><h1>Dam</h1>
    <p>{_TEXT}</p><ul><li>One</li><li>{_MORE}</li></ul></section><footer><p>{_TEXT}</p></footer></body>""",
    f"""<body data-main="0"><table><tr><td>{_LINKS}</td><td data-main="1"><h1>Minutes</h1><p>{_TEXT}</p>
    <p>{_MORE}</p></td></tr></table><p>Last changed in May.</p></body>""",
    f"""<body data-main="0"><div><div>{_LINKS}</div><div data-main="1"><h1>Plain page</h1><p>{_TEXT}</p><p>{_MORE}</p>
    <p>{_TEXT}</p></div><div><a href="/up">Back to top</a></div></div></body>""",
]
