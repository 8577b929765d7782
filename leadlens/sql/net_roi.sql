SELECT * FROM roi
