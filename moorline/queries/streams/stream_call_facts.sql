SELECT * FROM feed_to_call_facts
