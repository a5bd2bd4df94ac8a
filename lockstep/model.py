"""Constants shared by all jobs: key columns, sort orders and default names."""

MAIN_BRANCH = "main"
PRODUCTION = "prod"
TEST_ENVIRONMENT = "test"

# A deployment is identified by its repository and target environment.
DEPLOYMENT_KEY = ("repo_id", "environment")
SKIP_FLAGS = ("publish_skip", "unpublish_skip")

# An item is identified by its type and name within a repository or workspace.
ITEM_KEY = ("item_type", "item_name")
REPO_ITEM_KEY = ("repo_id", *ITEM_KEY)
WORKSPACE_ITEM_KEY = ("workspace_id", *ITEM_KEY)
DEPLOYMENT_ITEM_KEY = (*DEPLOYMENT_KEY, *ITEM_KEY)

# An item needs publishing when any of these columns differs.
CONTENT_COLUMNS = ("definition", "description")

# Ids are only tiebreakers for equal timestamps; they do not imply chronological order.
CHANGE_ORDER = ("changed_at", "change_id")
REVISION_ORDER = ("committed_at", "revision_id")
RUN_ORDER = ("started_at", "run_id")
RESPONSE_ORDER = ("responded_at", "response_id")
