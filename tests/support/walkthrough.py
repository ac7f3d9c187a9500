"""Golden scenarios from FIXTURES.md: a short chat in which a user block and a word ban are added and removed."""

RECORDS = [
    (1, "word", "spam", "spam|ADD"),
    (2, "word", "badword", "badword|ADD"),
    (3, "block", "bob", "bob|alice|BLOCK"),
    (4, "block", "alice", "alice|david|UNBLOCK"),
    (5, "message", "bob", "msg-1|alice|bob|hello bob"),
    (6, "message", "bob", "msg-2|alice|bob|this is spam text"),
    (7, "message", "bob", "msg-3|charlie|bob|badword should be hidden"),
    (8, "message", "alice", "msg-4|david|alice|normal message for alice"),
    (9, "block", None, "bob|alice|UNBLOCK"),
    (10, "message", None, "msg-100|alice|bob|hello after unblock"),
    (11, "word", None, "badword|REMOVE"),
    (12, "message", None, "msg-200|charlie|bob|badword is visible again"),
]

EXPECTED_FILTERED = [
    (7, "bob", "msg-3|charlie|bob|******* should be hidden"),
    (8, "alice", "msg-4|david|alice|normal message for alice"),
    (10, None, "msg-100|alice|bob|hello after unblock"),
    (12, None, "msg-200|charlie|bob|badword is visible again"),
]
