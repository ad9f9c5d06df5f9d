SELECT * FROM topic_changelog
