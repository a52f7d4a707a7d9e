"""Small invented pages from which the extraction of main text learns.

Elements of the class `marked-main` hold main text; that class is no feature.
"""

EXAMPLES = (
    """<html><head><title>Tides</title></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/sea">Sea</a></li><li><a href="/sky">Sky</a></li></ul></nav>
    <div class="ad">Buy one boat and get the oars for free, this week only.</div>
    <article class="marked-main"><h1>How the tides work</h1><p>Twice a day the sea rises and falls along most coasts of the world.</p>
    <p>Why?</p><p>The moon pulls at the water, and the water on the near side moves a little towards it, while on the far side it stays behind.</p>
    <p>See also <a href="/moon">the moon</a> and <a href="/sun">the sun</a>, which adds its own smaller part.</p><p><a href="/table">The table of tides for this year</a></p><p>More soon.</p></article>
    <footer>&copy; The tide office. All rights reserved, and all boats insured.</footer></body></html>""",
    """<body><header><div>The Daily Kettle</div><p>News about tea, every morning before breakfast</p></header>
    <div class="cookie-notice"><p>We use cookies to remember how you take your tea. Do you agree with that?</p><button>Yes</button></div>
    <main class="marked-main"><h2>Green or black</h2><p>Both come from the same plant.</p><ul><li>Green tea is heated soon after picking.</li><li>Black tea rests first.</li><li><a href="/white">White tea</a></li></ul>
    <table><tr><td>Green</td><td>80 degrees</td></tr></table></main>
    <aside><h3>Popular</h3><p>Our readers liked this story about a very old teapot most of all this week.</p><a href="/pot">A teapot</a></aside>
    <section class="comments"><h3>Two comments</h3><p>I have always preferred black tea, and my grandmother did so too.</p><p>Nice.</p></section>
    <form><label>Mail</label><p>Get our letter with new sorts of tea every Sunday morning.</p></form></body>""",
    """<body><div id="menu"><a href="/a">Paths</a> <a href="/b">Huts</a></div>
    <div class="content"><div class="marked-main"><h1>Over the pass</h1><p>The path starts behind the church and climbs through the wood for about an hour.</p>
    <p>Take water.</p><blockquote>Who sets out late comes home late.</blockquote><p>From the top you see three lakes and, on clear days, the sea.</p></div>
    <div class="share-buttons"><a href="/s">Share</a> this walk with your friends and family</div>
    <div class="related"><p>Other walks that you may like because you have read about this one</p><a href="/c">Down the river</a></div>
    <div id="comments"><p>We did this walk in June, and there was still a lot of snow near the top.</p><p>Thanks!</p></div></div>
    <div class="sidebar"><p>The weather in the hills for the next few days will be dry and mild.</p></div></body>""",
    """<body><ul><li><a href="/1">Start</a></li><li><a href="/2">Recipes</a></li><li><a href="/3">About</a></li></ul>
    <div class="marked-main"><h1>Bread without kneading it</h1><p>Mix flour, water, salt and very little yeast in a large bowl the evening before you want to bake.</p>
    <p>Let the dough rest for at least twelve hours under a cloth, then fold it a few times and leave it alone for one more hour.</p>
    <p>Bake it in a hot pot with a lid until the crust is dark and sounds hollow when you knock on it.</p></div>
    <p><a href="/4">Imprint</a> <a href="/5">Privacy</a> <a href="/6">Contact</a></p></body>""",
    """<body><article><header class="marked-main"><h1>A clock for the tower</h1><p>By our own reporter</p></header>
    <div class="marked-main"><p>The town has a new clock.</p><p>It was lifted into place on Monday while half of the town stood in the square and watched.</p></div>
    <div class="ad-box"><p>Watches and clocks of all sizes, repaired while you wait, next to the town hall.</p></div>
    <p class="marked-main">It strikes every quarter of an hour.</p><aside>The old clock can be seen in the museum from next week on.</aside>
    <form><p>Vote: is the new clock too loud for you at night or just right?</p></form>
    <section class="comments"><p>It woke me up three times in the first night alone, but it looks good.</p></section></article>
    <footer><p>The Tower Post is printed on paper made from old copies of the Tower Post.</p></footer></body>""",
    """<body><div class="has-sidebar"><div class="content-sidebar-wrap"><article class="post comments-open marked-main"><h1>Bees on the roof</h1>
    <p>Three hives have stood on the roof of the library since April, and the bees have found the lime trees.</p><p>Nobody was stung.</p></article></div>
    <div class="sidebar"><p>Open on all days except Monday, from nine in the morning until six.</p></div>
    <div class="site-footer"><p>The library and its roof belong to the town and are cleaned once a week.</p></div></div></body>""",
    """<body><div><a href="/">Home</a> <a href="/news">News</a> <a href="/shop">Shop</a></div>
    <div class="marked-main"><h1>The ferry is back</h1><div>After eight weeks in the yard the small ferry crosses the river again from six in the morning.</div>
    <div>The new engine is quieter, and the deck has room for four more bicycles than it had before the repair.</div>
    <div>Tickets cost the same as last year and can be bought on board or at the kiosk by the landing stage.</div></div>
    <div>&copy; 2023 River Line Ltd. All rights reserved.</div></body>""",
    """<body><table><tr><td><a href="/a">Index</a></td><td><a href="/b">Archive</a></td></tr></table>
    <div class="marked-main"><h2>How to store apples</h2><p>Keep them cool and dark, and never let two of them touch each other for the whole winter.</p>
    <p>Look through them every week and take out all that have gone soft before they spoil the ones around them.</p></div>
    <div><a href="/next">Next: how to store pears and quinces</a></div><div>Copyright by the orchard</div><div><a href="/imprint">Imprint</a></div></body>""",
    """<body><p><a href="/x">All letters</a></p><div class="marked-main"><p>Dear readers, this is the last letter of the year, and it is longer than the others because so much has happened.</p>
    <p>The archive is open again, the roof no longer leaks, and we have found the missing maps in a box of old curtains.</p>
    <p>We thank everyone who helped to carry the books down four floors and, some weeks later, up again.</p></div>
    <div>All rights reserved.</div></body>""",
    """<body><nav><a href="/">Home</a></nav><article class="marked-main"><h1>A short note</h1><p>The pool stays shut on Friday because the water is being changed.</p><p>Sorry.</p></article></body>""",
    """<body><article class="marked-main"><h1>Lost umbrella</h1><p>Somebody left a green umbrella in the reading room last Tuesday.</p><p>Ask at the desk.</p></article></body>""",
    """<body><div class="top-menu"><a href="/">Start</a></div><div class="post-content marked-main"><h2>Two new trams</h2><p>They are longer than the old ones and have doors on both sides.</p><ul><li>Line 4</li><li>Line 9</li></ul></div></body>""",
    """<body><main class="marked-main"><p>The market moves to the station square while the old one is being paved.</p><p>It opens at seven.</p></main><p><a href="/map">Map</a></p></body>""",
)
