-- First-week spending of both currencies per new account.
WITH spending AS (
    SELECT account_id, sink,
           CASE WHEN event_name = 'diamond_consume' THEN greatest(diamond_consume_amount, 0) ELSE 0 END
               AS diamonds,
           CASE WHEN event_name = 'sapphire_consume' THEN greatest(sapphire_consume_amount, 0) ELSE 0 END
               AS sapphires
    FROM {{first_week_events}}
)
SELECT account_id,
       coalesce(sum(diamonds) FILTER (sink = 'coin'), 0)::BIGINT AS diamond_coin,
       coalesce(sum(diamonds) FILTER (sink = 'turntable'), 0)::BIGINT AS diamond_turntable,
       coalesce(sum(diamonds) FILTER (sink = 'buy_player'), 0)::BIGINT AS diamond_buy_player,
       coalesce(sum(diamonds) FILTER (sink = 'clothes'), 0)::BIGINT AS diamond_clothes,
       coalesce(sum(diamonds) FILTER (sink = 'limit_shop'), 0)::BIGINT AS diamond_limit_shop,
       coalesce(sum(diamonds) FILTER (sink = 'daily_pass'), 0)::BIGINT AS diamond_daily_pass,
       coalesce(sum(diamonds) FILTER (sink = 'player_coin'), 0)::BIGINT AS diamond_player_coin,
       coalesce(sum(diamonds) FILTER (sink = 'battle_pass'), 0)::BIGINT AS diamond_battle_pass,
       coalesce(sum(diamonds) FILTER (sink = 'evolve_shop'), 0)::BIGINT AS diamond_evolve_shop,
       coalesce(sum(diamonds) FILTER (sink = 'skill_slot'), 0)::BIGINT AS diamond_skill_slot,
       coalesce(sum(diamonds) FILTER (sink = 'player_star'), 0)::BIGINT AS diamond_player_star,
       coalesce(sum(diamonds) FILTER (sink = 'monthly_card'), 0)::BIGINT AS diamond_monthly_card,
       coalesce(sum(diamonds) FILTER (sink = 'battle_pass_exp'), 0)::BIGINT AS diamond_battle_pass_exp,
       coalesce(sum(diamonds) FILTER (sink = 'contract_player_shop'), 0)::BIGINT AS diamond_contract_player_shop,
       coalesce(sum(diamonds) FILTER (sink = 'fancy'), 0)::BIGINT AS diamond_fancy,
       coalesce(sum(diamonds) FILTER (sink = 'clothes_status'), 0)::BIGINT AS diamond_clothes_status,
       coalesce(sum(diamonds) FILTER (sink = 'sticker'), 0)::BIGINT AS diamond_sticker,
       sum(diamonds)::BIGINT AS diamond_consume,
       sum(diamonds) / 7 AS diamond_consume_avg,
       sum(sapphires)::BIGINT AS sapphire_consume,
       sum(sapphires) / 7 AS sapphire_consume_avg
FROM spending
GROUP BY account_id
