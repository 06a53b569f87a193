-- The event types that the site documents.
SELECT unnest([
    'CommitComment', 'Create', 'Delete', 'Fork', 'Gollum', 'IssueComment', 'Issues', 'Member', 'Public',
    'PullRequest', 'PullRequestReview', 'PullRequestReviewComment', 'Push', 'Release', 'Sponsorship', 'Watch'
]) || 'Event' AS accepted
