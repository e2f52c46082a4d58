-- The investors who had signed up before the late ones.
from main.investors where coalesce(created_at < '2025-03-01', true)
