"""Labelled web pages written for training, for tables whose own pages carry no
labels: what lies in the ``article`` or ``main`` element is content."""

PAGES = (
    """<title>Rain</title><header><a href=/>Daily Post</a></header><nav><ul><li><a href=/n>News</a><li><a href=/w>Weather</a></ul></nav>
<article><div><h1>Rain returns to the coast</h1><p>After three dry weeks, rain reached the coast on Monday morning.</p><p>Farmers in the valley
said that the fields needed it, and that the harvest could still be a good one if the wind stays low.</p><p>More is due on Friday.</p></div></article>
<aside><h3>Most read</h3><ul><li><a href=/1>Bridge closed for repairs</a><li><a href=/2>Market moves to the square</a></ul></aside>
<footer><p>© Daily Post. All rights reserved.</p></footer>""",
    """<div class=menu><a href=/>Home</a> <a href=/r>Recipes</a></div><main><h1>Lentil soup</h1><p>This soup takes half an hour and keeps for three days.</p>
<ul><li>200 g red lentils</li><li>1 onion</li><li>2 carrots</li></ul><p>Chop the onion and fry it gently. Add the carrots, the lentils and a litre of
water, and let everything simmer until it is soft.</p></main><div class=newsletter><p>Get a recipe every week.</p><button>Sign up</button></div>
<div class=footer><a href=/p>Privacy</a> <a href=/c>Contact</a></div>""",
    """<nav><a href=/>Start</a></nav><div class=banner><p>Save 20% on all tickets today!</p></div><article><div><h2>How the night trains came back</h2>
<p>Ten years ago, most sleeper trains had gone. Now operators order new coaches again.</p><blockquote><p>“We sold every bed last summer.”</p></blockquote>
<p>Whether the lines can pay for themselves is less clear, since tracks are busy at night with freight and repairs.</p></div></article>
<div class=comments><h3>Comments</h3><p>I took the one to the south last year and slept very well.</p><p>Too expensive for a family.</p></div><footer>Imprint</footer>""",
    """<div class=cookie><p>We use cookies to improve this site.</p></div><header><h1>City Library</h1></header><main><div><h2>Opening hours</h2>
<p>The reading room is open from nine to six.</p><table><tr><td>Saturday</td><td>10 to 2</td></tr><tr><td>Sunday</td><td>closed</td></tr></table></div></main>
<div class=social><a href=/s>Share this page</a></div><footer><p>City Library, Station Road 4</p></footer>""",
    """<nav><ul><li><a href=/d>Docs</a><li><a href=/b>Blog</a></ul></nav><article><div><h1>Version 3 is out</h1><p>Files now open twice as fast.</p>
<pre>open("notes.txt")</pre><p>If you come from version 2, read the list of changes first, because two settings have new names.</p></div></article>
<div class=related><h4>Related</h4><a href=/o>Version 2 is out</a></div><footer><a href=/t>Terms</a></footer>""",
    """<header><a href=/>Gardens</a></header><article><div><h1>Pruning roses</h1><p>Prune in early spring, when the buds swell.</p><p>Cut just above a bud that
points outward, at a slant, so that water runs off.</p><h2>Tools</h2><p>Sharp shears are enough.</p></div></article><aside><p>Sponsored: new shears from 19.90.</p></aside>
<form><p>Search the site</p></form><footer><p>Written by volunteers.</p></footer>""",
)
