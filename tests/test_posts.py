"""Post reduction to the eight-field record."""

from citystreams.functions import posts
from tests.helpers import messages

# A made-up post in the feed's input format.
POST = {"id": 866000000000000001, "text": "sol &amp; tráfico &lt;b&gt; &quot;x&quot; &amp;lt;",
        "coordinates": {"coordinates": [-3.7038, 40.4168]},
        "user": {"id": 7, "followers_count": 10, "friends_count": 20, "lang": "es", "location": None,
                 "screen_name": "user7"},
        "place": {"fullName": "Madrid, España"}, "createdAt": "Jan 1, 2024 10:00:00 AM", "retweetCount": 3}


def test_full_post(spark):
    row = posts.decode_tweet(messages(spark, [POST])).collect()[0]
    assert row["id_str"] == "866000000000000001"
    assert row["createdAt"] == '"Jan 1, 2024 10:00:00 AM"'
    assert (row["Xcoord"], row["Ycoord"]) == ("40.4168", "-3.7038")
    assert row["place"] == '"Madrid, España"'
    assert row["text"] == 'sol & tráfico <b> "x" &lt;'
    assert row["user"].asDict() == {"id_str": "7", "followers_count": "10", "friends_count": "20",
                                    "lang": "es", "location": None, "screenName": "user7"}
    assert row["retweeted"] == "3"


def test_sparse_posts_get_markers(spark):
    only_id = {"id": 5}
    no_user_fields = {"id": None, "user": {"lang": None}, "coordinates": None, "place": None}
    frame = messages(spark, [only_id, no_user_fields, {}, "[1]", None])
    rows = posts.decode_tweet(frame).collect()
    assert len(rows) == 3
    first = rows[0]
    assert first["id_str"] == "5" and first["text"] == "Unknown" and first["place"] == "Unknown"
    assert first["user"]["screenName"] == "Unknown" and first["Xcoord"] == "Unknown"
    second = rows[1]
    assert second["id_str"] == "-1"
    assert second["user"].asDict() == {"id_str": "-1", "followers_count": "-1", "friends_count": "-1",
                                       "lang": None, "location": None, "screenName": None}
    assert posts.post_rejects(frame).count() == 2


def test_coordinates_are_written_without_an_exponent(spark):
    points = [[-0.0005, 12345678.5], [-3.70379, 40.0], [1e-5, 0.0]]
    frame = messages(spark, [{"id": i, "coordinates": {"coordinates": p}} for i, p in enumerate(points)])
    rows = {r["id_str"]: (r["Xcoord"], r["Ycoord"]) for r in posts.decode_tweet(frame).collect()}
    assert rows == {"0": ("12345678.5", "-0.0005"), "1": ("40.0", "-3.70379"), "2": ("0.0", "0.00001")}
