SELECT hold_id, status FROM holds WHERE status NOT IN ('active', 'cancelled', 'fulfilled')
